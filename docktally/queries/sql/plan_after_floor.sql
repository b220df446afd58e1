-- The plan that the choices in $1 give once moves that save under $2 cents are undone.
SELECT p.tracking_id, p.client, p.zone, current_service, current_carrier,
    current_cents / 100 AS current_cost,
    coalesce(c.service, current_service) AS optimal_service,
    coalesce(c.carrier, current_carrier) AS optimal_carrier,
    coalesce(c.total_cents, current_cents) / 100 AS optimal_cost,
    current_transit,
    coalesce(c.transit_days, current_transit) AS optimal_transit,
    coalesce(current_cents - c.total_cents, 0) / 100 AS savings,
    optimal_service <> current_service AS switched
FROM shipped_parcels p
LEFT JOIN $1 c ON c.tracking_id = p.tracking_id AND c.total_cents <= current_cents - $2
