SELECT invoice_line_id, tracking_id, carrier, invoice_date, billed_total,
    invoice_line_id IN (SELECT invoice_line_id FROM duplicate_billing) AS also_duplicate
FROM accepted_lines
WHERE NOT shipped_scan
