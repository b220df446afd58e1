WITH slower AS (FROM @cheapest_option(service_quotes, 1))
SELECT r.*, round(r.savings - l.savings, 2) AS extra_savings
FROM @plan_after_floor(slower, 50) r JOIN least_cost_service l USING (tracking_id)
