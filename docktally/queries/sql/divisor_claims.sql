SELECT *, round(sum(recovery_usd) OVER (PARTITION BY service ORDER BY invoice_month), 2) AS running_recovery_usd
FROM (
    SELECT carrier, service, date_trunc('month', invoice_date)::DATE AS invoice_month, divisor_applied,
        contract_divisor, count(*) AS lines, count(DISTINCT client) AS clients,
        sum(billed_weight_lb - billable_lb) AS excess_lb, round(sum(recovery_usd), 2) AS recovery_usd
    FROM audited_lines JOIN learned_divisors USING (carrier, service)
    WHERE exception_type = 'dim_misapplication'
    GROUP BY ALL
)
