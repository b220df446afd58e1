SELECT coalesce(sum(current_cents), 0) / 100 AS current_spend,
    coalesce(fsum(total), 0) AS next_year_spend,
    next_year_spend - current_spend AS increase_usd,
    increase_usd / nullif(current_spend, 0) AS increase_pct,
    increase_pct - 0.059e0 AS effective_vs_headline
FROM next_year_quotes
