SELECT invoice_line_id, tracking_id, billed_fuel, fuel_bearing, implied_fuel_pct, expected_fuel_pct
FROM matched_lines
WHERE flag_fuel_percentage_error
