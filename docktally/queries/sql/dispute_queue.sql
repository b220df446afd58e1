SELECT invoice_line_id, client, exception_type, recovery_usd,
    row_number() OVER queue AS position,
    row_number() OVER (PARTITION BY client ORDER BY recovery_usd DESC, invoice_line_id) AS client_position,
    round(sum(recovery_usd) OVER queue, 2) AS running_usd,
    running_usd / sum(recovery_usd) OVER () AS running_share
FROM audited_lines
WHERE recovery_usd > 0
WINDOW queue AS (ORDER BY recovery_usd DESC, invoice_line_id)
