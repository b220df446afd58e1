SELECT invoice_line_id, tracking_id, invoice_date, carrier, service, billed_total, copies, status
FROM invoice_rows
