-- The manifest rows in $1, quoted on the requested service or else on the default one.
WITH requested AS (FROM @with_terms($1)),
routed AS (
    SELECT tracking_id, ship_date, client, origin_dc, tier, zone, manifest_weight_lb,
        length_in, width_in, height_in, box_id, item_cube_in3, is_residential, das_type,
        address_correction, actual_days,
        IF(covered, service, (SELECT arg_min(service, service_ord) FROM carrier_services)) AS service
    FROM @with_quote(requested)
),
used AS (FROM @with_terms(routed))
FROM @with_quote(used)
