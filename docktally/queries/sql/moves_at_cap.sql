WITH held AS (FROM @choices_under_cap(best_choices, 'Vantrel', $1 / 100))
SELECT $1 AS cap_pct, floor($1 / 100 * count(*))::BIGINT AS cap_shipments,
    count(*) FILTER (optimal_carrier = 'Vantrel') AS regional_shipments,
    count(*) FILTER (switched) AS switched_shipments,
    coalesce(round(sum(savings), 2), 0) AS savings
FROM @plan_after_floor(held, 50)
