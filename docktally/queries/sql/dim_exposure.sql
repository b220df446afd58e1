SELECT tracking_id, actual_lb, dim_lb, dim_lb > actual_lb AS dim_billed,
    greatest(dim_lb - actual_lb, 0) AS dim_penalty_lb,
    IF(item_cube_in3 IS NULL, NULL, least(item_cube_in3 / box_cube_in3, 1)) AS cube_utilization,
    greatest(d.published_base - a.published_base, 0) * (1 - discount_pct) * (1 + fuel_pct) AS dim_penalty_usd
FROM quoted_shipments q
JOIN rate_table d ON d.service = q.service AND d.zone = q.zone AND d.weight_lb = least(greatest(dim_lb, 1), 70)
JOIN rate_table a ON a.service = q.service AND a.zone = q.zone AND a.weight_lb = least(actual_lb, 70)
