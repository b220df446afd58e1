SELECT invoice_line_id, tracking_id, client, carrier, service, zone AS shipped_zone, zone_billed,
    exception_type,
    round_even(greatest(least(billed_cents, far_cents) - right_cents, 0) / 100 * (1 + expected_fuel_pct) * 100, 0)
        / 100 AS overcharge_usd,
    IF(overbilled OR flag_rate_variance, least(overcharge_usd, recovery_usd), 0) AS claimed_usd,
    round(overcharge_usd - claimed_usd, 2) AS unclaimed_usd
FROM (
    SELECT a.*,
        greatest(least(ceil(billed_weight_lb), 70), 1) AS pounds,
        round(billed_base * 100) AS billed_cents,
        [
            round_even((rate_a + rate_b * z + pounds * (rate_c + rate_d * z)) * (1 - d.discount_pct) * 100, 0)
            FOR z IN [zone - 2, zone_billed - 2]
        ] AS cents,
        cents[1] AS right_cents,
        cents[2] AS far_cents
    FROM audited_lines a
    JOIN carrier_services s ON s.service = a.service
    JOIN discount_tiers d ON d.tier = a.tier AND d.mode = s.mode
    WHERE zone_billed > zone AND shipped_scan AND NOT flag_duplicate_billing
)
