SELECT invoice_line_id, tracking_id, client, carrier, invoice_date,
    actual_days - promised_days AS days_late, gsr_refund_usd
FROM audited_lines
WHERE gsr_eligible
