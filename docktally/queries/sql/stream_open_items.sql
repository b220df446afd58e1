WITH alone AS (SELECT invoice_line_id AS scope, invoice_line_id FROM accepted_lines)
SELECT invoice_line_id, tracking_id, invoice_date, carrier, client, matched, exception_type, recovery_usd,
    gsr_refund_usd, IF(matched, 0, round(billed_total - recovery_usd, 2)) AS suspense_usd
FROM @audit_of(alone)
WHERE NOT matched OR exception_type <> 'none' OR gsr_eligible
