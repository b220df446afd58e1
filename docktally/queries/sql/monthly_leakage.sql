SELECT n::INT AS month,
    (SELECT round(sum(expected_total), 2) FROM rate_manifest m WHERE m.month = n) AS spend,
    (SELECT round(sum(recovery_usd + gsr_refund_usd), 2) FROM audited_lines a WHERE a.month = n) AS leakage_usd,
    (SELECT 100 * sum(recovery_usd + gsr_refund_usd) FROM audited_lines a WHERE a.month = n)
        / (SELECT nullif(sum(expected_total), 0) FROM rate_manifest m WHERE m.month = n) AS leakage_pct
FROM range(1, 13) months(n)
