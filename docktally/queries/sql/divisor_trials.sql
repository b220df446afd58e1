-- Every overbilled line against every candidate divisor of its billed service.
SELECT invoice_line_id, carrier, service, contract_divisor, divisor::INT AS divisor,
    ceil(box_cube_in3 / divisor) = billed_weight_lb
        AND ceil(box_cube_in3 / divisor) > ceil(manifest_weight_lb) AS hit
FROM (
    SELECT *, dim_divisor AS contract_divisor, unnest(range(100, least(139, dim_divisor))) AS divisor
    FROM matched_lines JOIN carrier_services USING (carrier, service)
    WHERE overbilled AND dim_divisor >= 105
)
