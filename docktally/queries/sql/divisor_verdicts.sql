-- Hit counts and the test per candidate, for each scope of lines in $1 (scope, invoice_line_id).
SELECT *,
    median(IF(hits <= quiet_limit, hits, NULL)) OVER service_scope AS coincidence_baseline,
    min(IF(hits = peak, divisor, NULL)) OVER service_scope AS peak_divisor,
    peak >= 10 AND peak >= 5 * coincidence_baseline AND peak >= 0.03 * overbilled_lines AS systemic,
    systemic AND hits >= 0.75 * peak AS on_plateau
FROM (
    SELECT *,
        max(hits) OVER (PARTITION BY scope, service) AS peak,
        quantile_cont(hits, 0.4) OVER (PARTITION BY scope, service) AS quiet_limit
    FROM (
        SELECT scope, t.carrier, t.service, divisor, contract_divisor,
            count(*) AS overbilled_lines, count(*) FILTER (hit) AS hits
        FROM divisor_trials t JOIN $1 USING (invoice_line_id)
        GROUP BY ALL
    )
)
WINDOW service_scope AS (PARTITION BY scope, service)
