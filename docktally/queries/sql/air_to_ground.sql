SELECT count(*) AS air_to_ground_pkgs, coalesce(round(sum(savings), 2), 0) AS air_to_ground_savings
FROM rate_shop_plan
JOIN carrier_services was ON was.service = current_service
JOIN carrier_services becomes ON becomes.service = optimal_service
WHERE was.mode = 'Air' AND becomes.mode <> 'Air'
