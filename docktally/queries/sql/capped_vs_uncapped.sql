SELECT l.client, round(sum(l.savings), 2) AS unconstrained, round(sum(p.savings), 2) AS constrained,
    round(unconstrained - constrained, 2) AS cost_of_cap
FROM least_cost_service l JOIN rate_shop_plan p USING (tracking_id)
GROUP BY l.client
