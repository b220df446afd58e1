SELECT *, 0.059e0 AS gri_headline, 0.18e0 AS regional_cap,
    recovery_usd + gsr_usd + rateshop_savings + packaging_savings AS total_opportunity,
    total_opportunity / nullif(invoiced_spend, 0) AS opportunity_pct
FROM (
    SELECT count(*) AS shipments, count(DISTINCT carrier) AS carriers, count(DISTINCT client) AS clients,
        coalesce(fsum(expected_total), 0) AS contracted_spend
    FROM rate_manifest
)
POSITIONAL JOIN (
    SELECT count(*) AS invoice_lines, coalesce(fsum(billed_total), 0) AS invoiced_spend,
        coalesce(fsum(recovery_usd), 0) AS recovery_usd, coalesce(fsum(gsr_refund_usd), 0) AS gsr_usd,
        count(*) FILTER (exception_type <> 'none') AS exception_lines,
        avg((exception_type <> 'none')::INT) AS exception_rate
    FROM audited_lines
)
POSITIONAL JOIN (SELECT coalesce(fsum(savings), 0) AS rateshop_savings FROM rate_shop_plan)
POSITIONAL JOIN (SELECT coalesce(fsum(savings), 0) AS rateshop_savings_uncapped FROM least_cost_service)
POSITIONAL JOIN (SELECT * EXCLUDE (shipments_improvable) FROM packaging_summary)
POSITIONAL JOIN (SELECT increase_pct AS gri_pct, increase_usd AS gri_usd FROM rate_change_summary)
POSITIONAL JOIN air_to_ground
