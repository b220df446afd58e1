SELECT invoice_line_id, ship_date, tracking_id, carrier,
    (invoice_date - ship_date)::INT AS days_to_invoice, billed_total
FROM (SELECT DISTINCT tracking_id, ship_date FROM manifest_rows WHERE status IN ('accepted', 'conflicting_key'))
JOIN accepted_lines USING (tracking_id)
WHERE days_to_invoice BETWEEN 0 AND 60
