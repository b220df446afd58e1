SELECT source, amount_usd, amount_usd / nullif(invoiced_spend, 0) AS share_of_invoiced,
    IF(source = 'Remaining spend', NULL, amount_usd / nullif(total_opportunity, 0)) AS share_of_opportunity
FROM (
    SELECT *,
        unnest([
            'Billing errors recovered', 'Service failure refunds', 'Carrier and service mix',
            'Box right-sizing', 'Remaining spend'
        ]) AS source,
        unnest([recovery_usd, gsr_usd, rateshop_savings, packaging_savings, invoiced_spend - total_opportunity])
            AS amount_usd
    FROM headline_figures
)
