SELECT carrier, count(*) AS shipments, avg(expected_base) AS base_per_package,
    avg(expected_accessorials) AS accessorials_per_package, avg(expected_fuel) AS fuel_per_package,
    avg(expected_total) AS cost_per_package
FROM rate_manifest
GROUP BY carrier
