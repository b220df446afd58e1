WITH first_pick AS (FROM @best_addition(box_catalog)),
extended AS (FROM box_catalog UNION ALL BY NAME FROM box_candidates SEMI JOIN first_pick USING (box_id)),
picks AS (SELECT 1 AS round_no, * FROM first_pick UNION ALL SELECT 2, * FROM @best_addition(extended))
SELECT round_no, box_id, cents / 100 AS total_savings,
    (cents - coalesce(lag(cents) OVER (ORDER BY round_no), (SELECT sum(saved_cents) FROM smaller_boxes), 0)) / 100
        AS added_savings,
    shipments_moved
FROM picks
