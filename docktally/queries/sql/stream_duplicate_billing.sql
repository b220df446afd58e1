SELECT tracking_id, min(invoice_line_id) AS original_line_id, count(d.bill_number) AS duplicate_lines,
    round(sum(d.billed_total), 2) AS duplicate_usd,
    min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
FROM accepted_lines LEFT JOIN duplicate_billing d USING (invoice_line_id, tracking_id)
GROUP BY tracking_id
HAVING duplicate_lines > 0
