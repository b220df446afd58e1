SELECT tracking_id, client, carrier, service, zone, current_cents / 100 AS current_cost,
    total_cents / 100 AS next_year_cost, (total_cents - current_cents) / 100 AS increase
FROM next_year_quotes
