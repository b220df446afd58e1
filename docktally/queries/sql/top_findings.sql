SELECT 'exception' AS kind, row_number() OVER (ORDER BY recovery_usd DESC, exception_type)::INT AS position,
    exception_type AS subject, NULL::VARCHAR AS detail, lines AS volume, recovery_usd AS amount_usd,
    NULL::INT AS divisor_applied
FROM recovery_summary
QUALIFY position = 1
UNION ALL
SELECT 'migration', row_number() OVER (ORDER BY savings DESC, current_service, optimal_service)::INT AS position,
    current_service, optimal_service, shipments, savings, NULL
FROM migration_matrix
QUALIFY position <= 6
UNION ALL
SELECT 'divisor', row_number() OVER (ORDER BY lines DESC, carrier, service)::INT AS position,
    carrier, service, lines, NULL, divisor_applied
FROM learned_divisors
QUALIFY position <= 4
