WITH packed AS (
    SELECT p.* REPLACE (
        coalesce(fitted_sides[1], length_in) AS length_in,
        coalesce(fitted_sides[2], width_in) AS width_in,
        coalesce(fitted_sides[3], height_in) AS height_in
    ), coalesce(saved_cents, 0) AS box_cents
    FROM shipped_parcels p LEFT JOIN smaller_boxes s ON s.tracking_id = p.tracking_id AND saved_cents > 0
),
copies AS (FROM @on_every_service(packed)),
termed AS (FROM @with_terms(copies)),
offers AS (FROM @with_quote(termed))
SELECT p.tracking_id, box_cents > 0 AS repacked, coalesce(c.service, p.service) AS final_service,
    coalesce(c.total_cents, current_cents - box_cents) / 100 AS final_cost,
    round(current_cents / 100 - final_cost, 2) AS combined_savings,
    round(box_cents / 100 + l.savings - combined_savings, 2) AS overlap
FROM packed p
JOIN least_cost_service l ON l.tracking_id = p.tracking_id
LEFT JOIN @cheapest_option(offers, 0) c
    ON c.tracking_id = p.tracking_id AND c.total_cents <= current_cents - box_cents - 50
