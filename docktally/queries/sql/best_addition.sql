-- The candidate that makes the boxes in $1 worth most.
WITH unused AS (SELECT box_id AS catalog, * FROM box_candidates ANTI JOIN $1 USING (box_id)),
trials AS (
    FROM unused
    UNION ALL BY NAME
    SELECT unnest((SELECT list(catalog) FROM unused)) AS catalog, * FROM $1
)
SELECT catalog AS box_id, coalesce(sum(saved_cents), 0) AS cents,
    count(*) FILTER (fitted_box_id = catalog AND saved_cents > 0) AS shipments_moved
FROM unused LEFT JOIN @savings_from(trials) USING (catalog)
GROUP BY catalog
ORDER BY cents DESC, catalog
LIMIT 1
