-- The parcels in $1 with their terms under the announced increase, or under its lever $2 alone.
SELECT * REPLACE (
    IF($2 IN ('all', 'Base rate increase'),
        CASE mode WHEN 'Ground' THEN 0.059e0 WHEN 'Air' THEN 0.062e0 ELSE 0.048e0 END, 0) AS price_up,
    IF($2 IN ('all', 'DIM divisor tightening') AND mode = 'Ground' AND max_zone = 8,
        130, dim_divisor) AS dim_divisor,
    IF($2 IN ('all', 'Accessorial increases'), 0.072e0, 0) AS residential_up,
    IF($2 IN ('all', 'Accessorial increases'), [0, 0.095e0, 0.110e0, 0.085e0][das_type + 1], 0) AS das_up,
    IF($2 IN ('all', 'Accessorial increases'), 0.088e0, 0) AS handling_up,
    IF($2 IN ('all', 'Accessorial increases'), 0.065e0, 0) AS large_up,
    IF($2 IN ('all', 'Accessorial increases'), 0.060e0, 0) AS address_up,
    fuel_pct + IF($2 IN ('all', 'Fuel index shift') AND mode <> 'Postal', 0.008e0, 0) AS fuel_pct
)
FROM @with_terms($1)
