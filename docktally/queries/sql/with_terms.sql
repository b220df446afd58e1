-- The parcels in $1 with the terms of the service that each names, and no uplift on anything.
SELECT *,
    0e0 AS price_up, 0e0 AS residential_up, 0e0 AS das_up,
    0e0 AS handling_up, 0e0 AS large_up, 0e0 AS address_up
FROM (SELECT *, month(ship_date)::INT AS month FROM $1)
JOIN carrier_services USING (service)
JOIN discount_tiers USING (tier, mode)
JOIN fuel_rates USING (mode, month)
LEFT JOIN transit_times USING (service, zone)
