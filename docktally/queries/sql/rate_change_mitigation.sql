WITH copies AS (FROM @on_every_service(shipped_parcels)),
changed AS (FROM @with_next_year_terms(copies, 'all')),
offers AS (FROM @with_quote(changed))
SELECT n.client, count(*) AS shipments,
    sum(n.current_cents) / 100 AS current_spend,
    sum(n.total_cents) / 100 AS next_year_spend,
    count(*) FILTER (c.service <> n.service) AS switched_shipments,
    coalesce(sum(n.total_cents - c.total_cents), 0) / 100 AS absorbed_usd,
    round(next_year_spend - absorbed_usd - current_spend, 2) AS net_increase
FROM next_year_quotes n
LEFT JOIN @cheapest_option(offers, 0) c
    ON c.tracking_id = n.tracking_id AND c.total_cents <= n.total_cents - 50
GROUP BY n.client
