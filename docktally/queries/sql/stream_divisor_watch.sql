WITH monthly AS (SELECT date_trunc('month', invoice_date)::DATE AS scope, invoice_line_id FROM accepted_lines)
SELECT DISTINCT carrier, service, scope AS invoice_month, overbilled_lines, peak AS peak_hits,
    IF(peak > 0, peak_divisor, NULL) AS peak_divisor, coincidence_baseline, systemic
FROM @divisor_verdicts(monthly)
