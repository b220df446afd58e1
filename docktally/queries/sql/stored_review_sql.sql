SELECT coalesce(a.carrier, m.carrier) AS carrier,
    date_trunc('month', m.ship_date)::DATE AS ship_month,
    date_trunc('month', a.invoice_date)::DATE AS invoice_month,
    count(DISTINCT m.tracking_id) AS shipments,
    count(a.invoice_line_id) AS lines,
    coalesce(sum(a.billed_total::DECIMAL(18, 2)), 0)::DOUBLE AS invoiced_usd,
    coalesce(sum(a.billed_fuel::DECIMAL(18, 2)), 0)::DOUBLE AS fuel_usd,
    coalesce(sum(a.recovery_usd::DECIMAL(18, 2)), 0)::DOUBLE AS recovery_usd,
    coalesce(sum(m.expected_total::DECIMAL(18, 2)) FILTER (a.invoice_line_id IS NULL), 0)::DOUBLE AS unbilled_usd
FROM audited_lines a FULL JOIN rate_manifest m ON a.tracking_id = m.tracking_id
GROUP BY 1, 2, 3
