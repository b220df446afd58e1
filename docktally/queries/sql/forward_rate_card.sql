SELECT service, zone, weight_lb, published_base,
    published_base * (1 + CASE mode WHEN 'Ground' THEN 0.059e0 WHEN 'Air' THEN 0.062e0 ELSE 0.048e0 END)
        AS next_year_base,
    dim_divisor,
    IF(mode = 'Ground' AND max_zone = 8, 130, dim_divisor) AS next_year_divisor
FROM rate_table JOIN carrier_services USING (service, mode)
