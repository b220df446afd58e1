SELECT invoice_line_id, tracking_id, invoice_date, carrier, service, billed_total, matched, client,
    month, billable_lb, expected_total, variance_usd
FROM matched_lines
