-- What the shipments that get a smaller box cost in it, per catalog in $1.
WITH smaller AS (
    SELECT * REPLACE (fitted_sides[1] AS length_in, fitted_sides[2] AS width_in, fitted_sides[3] AS height_in)
    FROM shipped_parcels JOIN @fitted_from($1) USING (tracking_id)
    WHERE fitted_cube_in3 < length_in * width_in * height_in
),
termed AS (FROM @with_terms(smaller))
SELECT tracking_id, catalog, fitted_box_id, fitted_sides, box_cube_in3, billable_lb, total_cents,
    greatest(current_cents - total_cents, 0) AS saved_cents
FROM @with_quote(termed)
