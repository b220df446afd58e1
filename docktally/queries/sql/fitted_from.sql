-- Each measured shipment's box per catalog in $1, a table of boxes with a catalog column.
SELECT tracking_id, catalog, item_cube_in3 * 1.25e0 AS needed_in3, b.box_id AS fitted_box_id,
    b.length_in * b.width_in * b.height_in AS fitted_cube_in3,
    fitted_cube_in3 >= needed_in3 AS fits,
    [b.length_in, b.width_in, b.height_in] AS fitted_sides
FROM accepted_shipments JOIN $1 b ON item_cube_in3 IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY tracking_id, catalog
    ORDER BY fits DESC, IF(fits, fitted_cube_in3, -fitted_cube_in3), b.box_id
) = 1
