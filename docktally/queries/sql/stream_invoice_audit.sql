WITH alone AS (SELECT invoice_line_id AS scope, invoice_line_id FROM accepted_lines)
SELECT invoice_line_id, tracking_id, client, carrier, exception_type, recovery_usd, gsr_refund_usd
FROM @audit_of(alone)
WHERE exception_type <> 'none' OR gsr_eligible
