SELECT invoice_line_id, tracking_id,
    first(invoice_line_id) OVER bills AS original_line_id,
    row_number() OVER bills AS bill_number,
    (invoice_date - first(invoice_date) OVER bills)::INT AS days_after_original,
    billed_total
FROM accepted_lines
WHERE tracking_id IS NOT NULL
WINDOW bills AS (PARTITION BY tracking_id ORDER BY invoice_line_id)
QUALIFY bill_number > 1
