SELECT invoice_line_id, tracking_id, billed_base, expected_base, base_gap::DOUBLE AS base_gap,
    tolerance_usd::DOUBLE AS tolerance_usd
FROM matched_lines
WHERE flag_rate_variance
