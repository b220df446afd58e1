SELECT carrier, exception_type, count(*) AS lines,
    round(sum(billed_base - expected_base), 2) AS base_variance,
    round(sum(billed_accessorials - expected_accessorials), 2) AS accessorial_variance,
    round(sum(billed_fuel - expected_fuel), 2) AS fuel_variance,
    round(sum(variance_usd) - base_variance - accessorial_variance - fuel_variance, 2) AS other_variance,
    round(sum(variance_usd), 2) AS variance_usd,
    round(sum(recovery_usd), 2) AS recovery_usd,
    count(*) FILTER (variance_usd < 0) AS underbilled_lines,
    count(*) FILTER (zone_billed <> zone) AS zone_mismatches,
    count(*) FILTER (service <> service_used) AS service_mismatches
FROM audited_lines
WHERE matched
GROUP BY carrier, exception_type
