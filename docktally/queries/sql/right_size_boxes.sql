SELECT tracking_id, client, carrier, box_id, cube_utilization, dim_billed, m.billable_lb, actual_lb,
    dim_penalty_lb, expected_total AS current_cost,
    coalesce(s.box_cube_in3, m.box_cube_in3) AS rightsized_box_cube,
    coalesce(s.billable_lb, m.billable_lb) AS rightsized_billable_lb,
    coalesce(s.total_cents / 100, expected_total) AS rightsized_cost,
    coalesce(s.saved_cents, 0) / 100 AS packaging_savings
FROM rate_manifest m JOIN dim_exposure USING (tracking_id) LEFT JOIN smaller_boxes s USING (tracking_id)
