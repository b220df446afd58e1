SELECT origin_dc, lines, discrepancies, avg_excess_lb,
    discrepancies / lines AS discrepancy_rate,
    (all_found - discrepancies) / nullif(all_lines - lines, 0) AS rate_elsewhere,
    (discrepancy_rate - rate_elsewhere) / nullif(
        sqrt(all_found / all_lines * (1 - all_found / all_lines) * (1 / lines + 1 / nullif(all_lines - lines, 0))), 0
    ) AS z_score,
    coalesce(z_score >= 3, false) AS check_scales
FROM (
    SELECT origin_dc, count(*) AS lines, count(*) FILTER (by_scale) AS discrepancies,
        avg(billed_weight_lb - billable_lb) FILTER (by_scale) AS avg_excess_lb,
        sum(lines) OVER () AS all_lines, sum(discrepancies) OVER () AS all_found
    FROM (
        SELECT *, overbilled AND invoice_line_id NOT IN (SELECT unnest(explained) FROM peeled_divisors) AS by_scale
        FROM audited_lines
    )
    WHERE matched AND NOT flag_duplicate_billing
    GROUP BY origin_dc
)
