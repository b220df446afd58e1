SELECT $1 AS floor_cents, count(*) AS switched_shipments, coalesce(round(sum(savings), 2), 0) AS savings
FROM @plan_after_floor(best_choices, $1)
WHERE switched
