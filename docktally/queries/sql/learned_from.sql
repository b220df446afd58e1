-- The systemic divisors per scope of lines in $1, each with the lines that its plateau explains.
SELECT scope, v.carrier, v.service, overbilled_lines, peak_divisor AS divisor_applied,
    min(v.divisor) AS plateau_min, max(v.divisor) AS plateau_max, v.contract_divisor,
    count(DISTINCT invoice_line_id) AS lines, coincidence_baseline,
    list(DISTINCT invoice_line_id) AS explained
FROM @divisor_verdicts($1) v
JOIN divisor_trials USING (service, divisor)
JOIN $1 USING (scope, invoice_line_id)
WHERE on_plateau AND hit
GROUP BY ALL
