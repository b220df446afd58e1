WITH laned AS (
    SELECT tracking_id, savings, {
        'origin_dc': origin_dc, 'zone': m.zone, 'promised_days': promised_days,
        'weight_band': CASE WHEN billable_lb <= 5 THEN 'light' WHEN billable_lb <= 20 THEN 'mid' ELSE 'heavy' END
    } AS lane
    FROM rate_manifest m JOIN least_cost_service USING (tracking_id)
),
lanes AS (SELECT lane, count(*) AS shipments, round(sum(savings), 2) AS best_case FROM laned GROUP BY lane),
best AS (
    SELECT lane, service, count(*) AS moved, sum(current_cents - total_cents) AS cents
    FROM service_quotes JOIN laned USING (tracking_id)
    WHERE covered AND transit_days <= current_transit AND current_cents - total_cents >= 50
    GROUP BY lane, service, service_ord
    QUALIFY row_number() OVER (PARTITION BY lane ORDER BY cents DESC, service_ord) = 1
)
SELECT unnest(lane), shipments, service AS default_service, coalesce(moved, 0) AS moved_shipments,
    coalesce(cents, 0) / 100 AS savings, best_case AS best_case_savings
FROM lanes LEFT JOIN best USING (lane)
