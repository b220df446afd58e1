SELECT avg(d.dim_billed::INT) AS dim_billed_share,
    avg(d.cube_utilization) AS avg_cube_utilization,
    coalesce(fsum(dim_penalty_usd), 0) AS dim_penalty_spend,
    coalesce(round(sum(r.packaging_savings), 2), 0) AS packaging_savings,
    count(*) FILTER (r.packaging_savings > 0) AS shipments_improvable
FROM dim_exposure d JOIN right_size_boxes r USING (tracking_id)
