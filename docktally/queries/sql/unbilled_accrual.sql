SELECT month_end, carrier, count(*) AS open_shipments, round(sum(expected_total), 2) AS accrued_usd,
    min(ship_date) AS oldest_ship_date,
    count(*) FILTER (NOT EXISTS (FROM accepted_lines l WHERE l.tracking_id = m.tracking_id)) AS never_billed
FROM (SELECT DISTINCT last_day(ship_date) AS month_end FROM rate_manifest)
JOIN rate_manifest m ON ship_date <= month_end
WHERE NOT EXISTS (FROM accepted_lines l WHERE l.tracking_id = m.tracking_id AND invoice_date <= month_end)
GROUP BY month_end, carrier
