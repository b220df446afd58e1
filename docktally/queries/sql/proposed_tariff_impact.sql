WITH listed AS (
    SELECT service, zone, weight_lb AS billable_lb,
        published_base * (96 + (7 * zone + 13 * weight_lb) % 17) / 100 AS listed_base
    FROM rate_table
),
variants AS (
    SELECT * REPLACE (IF(divided AND service_ord % 2 <> 0, 120, dim_divisor) AS dim_divisor)
    FROM (SELECT *, unnest([false, true]) AS divided FROM @with_terms(shipped_parcels))
),
costs AS (
    SELECT *, listed_base * (1 - discount_pct) AS net,
        (net + acc_residential + acc_das + acc_additional_handling + acc_large_package) * fuel_pct AS net_fuel,
        round_even((net + accessorials + net_fuel) * 100, 0) AS listed_cents
    FROM @with_quote(variants) LEFT JOIN listed USING (service, zone, billable_lb)
)
SELECT tracking_id, a.client, a.service, a.current_cents / 100 AS current_cost, b.billable_lb AS proposed_lb,
    a.listed_cents / 100 AS list_only_cost,
    IF(b.listed_base IS NOT NULL, b.total_cents / 100, NULL) AS divisor_only_cost,
    b.listed_cents / 100 AS proposed_cost,
    (b.listed_cents - a.current_cents) / 100 AS increase
FROM costs a JOIN costs b USING (tracking_id)
WHERE b.divided AND NOT a.divided
