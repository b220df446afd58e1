SELECT dimension, group_value, count(*) AS shipments,
    round(sum(current_cost), 2) AS current_spend,
    round(sum(optimal_cost), 2) AS optimized_spend,
    round(sum(savings), 2) AS savings,
    avg(switched::INT) AS switch_rate,
    sum(savings) / nullif(sum(current_cost), 0) AS savings_pct
FROM (
    SELECT *,
        unnest(['client', 'zone', 'current_carrier', 'current_service']) AS dimension,
        unnest([client, zone::VARCHAR, current_carrier, current_service]) AS group_value
    FROM rate_shop_plan
)
GROUP BY ALL
