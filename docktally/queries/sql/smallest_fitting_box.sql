SELECT tracking_id, needed_in3, fitted_box_id, fitted_cube_in3, fits
FROM accepted_shipments LEFT JOIN @fitted_from(stocked_boxes) USING (tracking_id)
