-- Accepted lines beside their rated shipment, with the tests that need nothing else.
SELECT l.*, m.* EXCLUDE (tracking_id, carrier, service), m.service AS service_used,
    m.tracking_id IS NOT NULL AS matched,
    coalesce(billed_weight_lb > m.billable_lb, false) AS overbilled,
    round(billed_total - expected_total, 2) AS variance_usd,
    billed_base::DECIMAL(18, 2) - expected_base::DECIMAL(18, 2) AS base_gap,
    greatest(0.25, 0.02 * expected_base::DECIMAL(18, 2)) AS tolerance_usd,
    billed_base + billed_accessorials - billed_address_correction * 21 AS fuel_bearing,
    IF(fuel_bearing > 0, billed_fuel / fuel_bearing, 0) AS implied_fuel_pct,
    matched AND billed_weight_lb = m.billable_lb AND base_gap > tolerance_usd AS flag_rate_variance,
    matched AND implied_fuel_pct > expected_fuel_pct + 0.004e0 AS flag_fuel_percentage_error,
    matched AND billed_residential = 1 AND NOT m.is_residential AS flag_unearned_residential,
    matched AND billed_address_correction = 1 AND NOT m.address_correction AS flag_unearned_address_correction,
    matched AND billed_peak = 1 AND NOT q.in_peak AS flag_unearned_peak_surcharge,
    q.peak_fee
FROM accepted_lines l
LEFT JOIN rate_manifest m ON m.tracking_id = l.tracking_id
LEFT JOIN quoted_shipments q ON q.tracking_id = l.tracking_id
