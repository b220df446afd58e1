FROM winning_amendments
WHERE NOT is_void AND ship_date IS NOT NULL AND is_residential IS NOT NULL
    AND address_correction IS NOT NULL AND zone BETWEEN 2 AND 8 AND das_type BETWEEN 0 AND 3
    AND service IN (SELECT service FROM carrier_services)
    AND tier IN (SELECT tier FROM discount_tiers)
    AND len([
        x FOR x IN [manifest_weight_lb, length_in, width_in, height_in, coalesce(item_cube_in3, 1)]
        IF x > 0 AND isfinite(x)
    ]) = 5
