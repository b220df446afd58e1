WITH measured AS (
    SELECT {'origin_dc': origin_dc, 'box_id': r.box_id} AS line, cube_utilization < 0.5 AS below,
        packaging_savings, fitted_box_id
    FROM right_size_boxes r JOIN accepted_shipments USING (tracking_id) JOIN smallest_fitting_box USING (tracking_id)
    WHERE cube_utilization IS NOT NULL
),
suggestions AS (
    SELECT line, fitted_box_id AS suggested_box_id
    FROM measured
    WHERE below AND packaging_savings > 0
    GROUP BY line, fitted_box_id
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY count(*) DESC, fitted_box_id) = 1
)
SELECT line.origin_dc, line.box_id, count(*) AS shipments, count(*) FILTER (below) AS below_floor,
    avg(below::INT) AS below_floor_share,
    coalesce(round(sum(packaging_savings) FILTER (below), 2), 0) AS avoidable_usd, suggested_box_id
FROM measured LEFT JOIN suggestions USING (line)
GROUP BY ALL
