WITH labels_seen AS MATERIALIZED (
    SELECT * REPLACE (row_number() OVER () AS tracking_id), tracking_id AS label
    FROM manifest_rows
    WHERE status IN ('accepted', 'conflicting_key')
),
rated AS (FROM @on_service_used(labels_seen)),
promised AS (SELECT l.*, r.transit_days AS current_transit FROM labels_seen l JOIN rated r USING (tracking_id)),
copies AS (FROM @on_every_service(promised)),
termed AS (FROM @with_terms(copies)),
offers AS (FROM @with_quote(termed))
SELECT l.label AS tracking_id, r.ship_date, r.manifest_weight_lb, r.service, r.billable_lb,
    r.total_cents / 100 AS expected_total,
    coalesce(c.service, r.service) AS optimal_service,
    coalesce(r.total_cents - c.total_cents, 0) / 100 AS savings
FROM rated r
JOIN labels_seen l ON l.tracking_id = r.tracking_id
LEFT JOIN @cheapest_option(offers, 0) c
    ON c.tracking_id = r.tracking_id AND c.total_cents <= r.total_cents - 50
