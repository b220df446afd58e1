SELECT tracking_id, ship_date, month, client, origin_dc, zone, service, carrier, mode, tier,
    discount_pct, manifest_weight_lb, length_in, width_in, height_in, box_id, item_cube_in3,
    box_cube_in3, is_residential, das_type, address_correction, billable_lb,
    round_even(base * 100, 0) / 100 AS expected_base,
    round_even(acc_residential * 100, 0) / 100 AS expected_resi,
    round_even(acc_das * 100, 0) / 100 AS expected_das,
    round_even(acc_additional_handling * 100, 0) / 100 AS expected_ah,
    round_even(acc_large_package * 100, 0) / 100 AS expected_lp,
    round_even(acc_address_correction * 100, 0) / 100 AS expected_addr,
    round_even(acc_peak * 100, 0) / 100 AS expected_peak,
    fuel_pct AS expected_fuel_pct,
    round_even(accessorials * 100, 0) / 100 AS expected_accessorials,
    round_even(fuel * 100, 0) / 100 AS expected_fuel,
    total_cents / 100 AS expected_total,
    transit_days AS promised_days,
    actual_days,
    coalesce(actual_days > transit_days, false) AS delivered_late,
    mode = 'Air' AS service_guaranteed
FROM quoted_shipments
