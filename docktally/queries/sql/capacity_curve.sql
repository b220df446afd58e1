@moves_at_cap(0) UNION ALL @moves_at_cap(5) UNION ALL @moves_at_cap(10) UNION ALL @moves_at_cap(18)
UNION ALL @moves_at_cap(25) UNION ALL @moves_at_cap(30) UNION ALL @moves_at_cap(100)
