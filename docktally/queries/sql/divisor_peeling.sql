SELECT carrier, service, scope AS round_no, overbilled_lines, divisor_applied, plateau_min, plateau_max,
    lines, coincidence_baseline
FROM peeled_divisors
