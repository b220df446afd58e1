SELECT invoice_line_id, exception_type, billed_total, recovery_usd
FROM audited_lines
WHERE exception_type <> 'none'
