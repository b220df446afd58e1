SELECT *, round(first(savings) OVER (ORDER BY floor_cents) - savings, 2) AS forgone_savings
FROM (
    @moves_at_floor(0) UNION ALL @moves_at_floor(25) UNION ALL @moves_at_floor(50)
    UNION ALL @moves_at_floor(100) UNION ALL @moves_at_floor(200) UNION ALL @moves_at_floor(500)
)
