WITH trials AS (
    SELECT *, unnest((SELECT list(s) FROM rate_scenarios s), recursive := true)
    FROM @with_terms(shipped_parcels)
),
changed AS (
    SELECT * REPLACE (
        CASE mode WHEN 'Ground' THEN ground_uplift WHEN 'Air' THEN air_uplift ELSE postal_uplift END AS price_up,
        fee_uplift AS residential_up, fee_uplift AS das_up, fee_uplift AS handling_up,
        fee_uplift AS large_up, fee_uplift AS address_up,
        fuel_pct + IF(mode = 'Postal', 0, fuel_shift) AS fuel_pct,
        coalesce(IF(mode = 'Ground' AND max_zone = 8, ground_divisor, NULL), dim_divisor) AS dim_divisor
    )
    FROM trials
)
SELECT scenario, carrier, count(*) AS shipments,
    sum(current_cents) / 100 AS current_spend,
    sum(total_cents) / 100 AS scenario_spend,
    sum(total_cents - current_cents) / 100 AS increase_usd,
    increase_usd / nullif(current_spend, 0) AS increase_pct
FROM @with_quote(changed)
GROUP BY scenario, carrier
