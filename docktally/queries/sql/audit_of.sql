-- The audit of each scope of lines in $1 (scope, invoice_line_id), as if there were no other lines.
WITH by_divisor AS (SELECT scope, unnest(explained) AS invoice_line_id, true AS found FROM @learned_from($1)),
flagged AS (
    SELECT *,
        tracking_id IS NOT NULL
            AND invoice_line_id > min(invoice_line_id) OVER (PARTITION BY scope, tracking_id)
            AS flag_duplicate_billing,
        NOT shipped_scan AS flag_manifested_not_shipped,
        found IS NOT NULL AS flag_dim_misapplication,
        overbilled AND found IS NULL AS flag_weight_discrepancy
    FROM $1 JOIN matched_lines USING (invoice_line_id) LEFT JOIN by_divisor USING (scope, invoice_line_id)
)
SELECT *,
    CASE
        WHEN flag_duplicate_billing THEN 'duplicate_billing'
        WHEN flag_manifested_not_shipped THEN 'manifested_not_shipped'
        WHEN flag_dim_misapplication THEN 'dim_misapplication'
        WHEN flag_weight_discrepancy THEN 'weight_discrepancy'
        WHEN flag_rate_variance THEN 'rate_variance'
        WHEN flag_fuel_percentage_error THEN 'fuel_percentage_error'
        WHEN flag_unearned_residential THEN 'unearned_residential'
        WHEN flag_unearned_address_correction THEN 'unearned_address_correction'
        WHEN flag_unearned_peak_surcharge THEN 'unearned_peak_surcharge'
        ELSE 'none'
    END AS exception_type,
    CASE
        WHEN exception_type IN ('duplicate_billing', 'manifested_not_shipped') THEN billed_total
        WHEN exception_type IN ('dim_misapplication', 'weight_discrepancy', 'rate_variance')
            THEN (billed_base - expected_base) * (1 + expected_fuel_pct)
        WHEN exception_type = 'fuel_percentage_error' THEN billed_fuel - fuel_bearing * expected_fuel_pct
        WHEN exception_type = 'unearned_residential'
            THEN IF(mode = 'Air', 5.20e0, 5.95e0) * (1 + expected_fuel_pct)
        WHEN exception_type = 'unearned_address_correction' THEN 21
        WHEN exception_type = 'unearned_peak_surcharge' THEN peak_fee
        ELSE 0
    END AS claim,
    round_even(least(greatest(claim, 0), billed_total) * 100, 0) / 100 AS recovery_usd,
    matched AND service_guaranteed AND delivered_late
        AND NOT flag_duplicate_billing AND shipped_scan AS gsr_eligible,
    IF(gsr_eligible, billed_total, 0) AS gsr_refund_usd
FROM flagged
