-- Each distinct manifest row with its number of copies and its status.
SELECT *,
    CASE
        WHEN tracking_id IS NULL OR ship_date IS NULL OR tier IS NULL OR zone IS NULL
            OR service IS NULL OR manifest_weight_lb IS NULL OR length_in IS NULL
            OR width_in IS NULL OR height_in IS NULL OR is_residential IS NULL
            OR das_type IS NULL OR address_correction IS NULL THEN 'missing_value'
        WHEN len([
            x FOR x IN [manifest_weight_lb, length_in, width_in, height_in, item_cube_in3]
            IF x <= 0 OR NOT isfinite(x)
        ]) > 0 THEN 'bad_measure'
        WHEN service NOT IN (SELECT service FROM carrier_services)
            OR tier NOT IN (SELECT tier FROM discount_tiers)
            OR zone NOT BETWEEN 2 AND 8 OR das_type NOT BETWEEN 0 AND 3 THEN 'unknown_code'
        WHEN count(*) OVER (PARTITION BY tracking_id) > 1 THEN 'conflicting_key'
        ELSE 'accepted'
    END AS status
FROM (SELECT *, count(*) AS copies FROM shipment_manifest GROUP BY ALL)
