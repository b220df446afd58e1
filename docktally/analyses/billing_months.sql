-- In which months each month's shipments were billed, on the views of a stored review.
-- An unmatched line has no ship month, and a shipment without a line no invoice month.
SELECT carrier, trunc(ship_date, 'month') AS ship_month, trunc(invoice_date, 'month') AS invoice_month,
    count(DISTINCT IF(matched, tracking_id, NULL)) AS shipments,
    count(*) AS lines,
    sum(rint(billed_total * 100)) / 100 AS invoiced_usd,
    sum(rint(billed_fuel * 100)) / 100 AS fuel_usd,
    sum(rint(recovery_usd * 100)) / 100 AS recovery_usd,
    0D AS unbilled_usd
FROM audited
GROUP BY 1, 2, 3
UNION ALL
SELECT carrier, trunc(ship_date, 'month'), NULL, count(*), 0, 0D, 0D, 0D, sum(rint(expected_total * 100)) / 100
FROM shipments
-- A label has one original bill, so even a photocopied label joins as a single row.
ANTI JOIN (SELECT tracking_id FROM audited WHERE matched AND NOT flag_duplicate_billing) USING (tracking_id)
GROUP BY 1, 2
