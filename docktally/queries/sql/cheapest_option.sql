-- Each shipment's cheapest feasible quote in $1 that is at most $2 days slower than its promise.
SELECT tracking_id, service, carrier, transit_days, total, total_cents
FROM $1
WHERE covered AND transit_days <= current_transit + $2
QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY total, service_ord) = 1
