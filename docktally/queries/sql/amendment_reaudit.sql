SELECT invoice_line_id, o.tracking_id, o.carrier, amendment_id,
    o.exception_type AS old_exception_type, n.exception_type AS new_exception_type,
    o.recovery_usd AS old_recovery_usd, n.recovery_usd AS new_recovery_usd,
    o.gsr_refund_usd AS old_gsr_refund_usd, n.gsr_refund_usd AS new_gsr_refund_usd,
    round(n.claim - o.claim, 2) AS change_usd,
    CASE WHEN (n.claim > 0) = (o.claim > 0) THEN 'revise' WHEN n.claim > 0 THEN 'raise' ELSE 'withdraw' END AS action
FROM (SELECT *, recovery_usd + gsr_refund_usd AS claim FROM invoice_audit) o
JOIN (
    SELECT *, recovery_usd + gsr_refund_usd AS claim FROM @invoice_audit[accepted_shipments := amended_shipments]
) n USING (invoice_line_id)
LEFT JOIN winning_amendments w ON w.tracking_id = o.tracking_id
WHERE (o.exception_type, o.recovery_usd, o.gsr_refund_usd) <> (n.exception_type, n.recovery_usd, n.gsr_refund_usd)
