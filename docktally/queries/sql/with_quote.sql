-- Coverage, weights and the unrounded quote of the parcels in $1, which carry their terms.
SELECT *,
    acc_residential + acc_das + acc_additional_handling + acc_large_package
        + acc_address_correction + acc_peak AS accessorials,
    (base + acc_residential + acc_das + acc_additional_handling + acc_large_package) * fuel_pct AS fuel,
    base + accessorials + fuel AS total,
    round_even(total * 100, 0)::BIGINT AS total_cents
FROM (
    SELECT *,
        zone_ok AND weight_ok AND size_ok AS covered,
        greatest(
            rate_a * 0.92e0,
            rate_a + rate_b * (zone - 2) + billable_lb * (rate_c + rate_d * (zone - 2))
        ) * (1 + price_up) AS published_base,
        published_base * (1 - discount_pct) AS base,
        IF(mode <> 'Postal' AND is_residential, IF(mode = 'Air', 5.20e0, 5.95e0), 0)
            * (1 + residential_up) AS acc_residential,
        IF(mode <> 'Postal', [0, 4.85e0, 9.10e0, 3.95e0][das_type + 1], 0) * (1 + das_up) AS acc_das,
        IF(mode <> 'Postal' AND additional_handling AND NOT large_package, 17.5e0, 0)
            * (1 + handling_up) AS acc_additional_handling,
        IF(mode <> 'Postal' AND large_package, 145e0, 0) * (1 + large_up) AS acc_large_package,
        IF(mode <> 'Postal' AND address_correction, 21e0, 0) * (1 + address_up) AS acc_address_correction,
        IF(mode <> 'Postal' AND is_residential AND in_peak, peak_fee, 0) AS acc_peak
    FROM (
        SELECT *,
            length_in * width_in * height_in AS box_cube_in3,
            list_sort([length_in, width_in, height_in], 'DESC') AS sides,
            sides[1] + 2 * (sides[2] + sides[3]) AS length_and_girth,
            ceil(manifest_weight_lb) AS actual_lb,
            ceil(box_cube_in3 / dim_divisor) AS dim_lb,
            least(greatest(actual_lb, dim_lb, 1), 70)::INT AS billable_lb,
            sides[1] > 48 OR sides[2] > 30 OR manifest_weight_lb > 50 AS additional_handling,
            length_and_girth > 105 AS large_package,
            strftime(ship_date, '%m-%d') NOT BETWEEN '01-16' AND '10-14' AS in_peak,
            CASE WHEN billable_lb <= 5 THEN 1.65e0 WHEN billable_lb <= 20 THEN 3.10e0 ELSE 6 END AS peak_fee,
            zone BETWEEN min_zone AND max_zone AS zone_ok,
            actual_lb <= max_weight AND dim_lb <= max_weight AS weight_ok,
            mode <> 'Postal' OR (sides[1] <= 22 AND length_and_girth <= 84) AS size_ok
        FROM $1
    )
)
