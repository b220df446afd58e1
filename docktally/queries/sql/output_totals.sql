-- The rows and the control total of each table and report of a review.
SELECT name,
    IF(name IN ('shipments', 'invoices'), 'data/' || name || '.parquet', 'outputs/' || name || '.csv') AS path,
    row_count, coalesce(total, 0)::DOUBLE AS control_total
FROM (
    SELECT 'shipments' AS name, count(*) AS row_count, sum(expected_total) AS total FROM rate_manifest
    UNION ALL SELECT 'invoices', count(*), sum(billed_total) FROM accepted_lines
    UNION ALL SELECT 'exception_register', count(*), sum(recovery_usd) FROM exception_register
    UNION ALL SELECT 'recovery_summary', count(*), sum(recovery_usd) FROM recovery_summary
    UNION ALL SELECT 'detection_scorecard', count(*), sum(detected) FROM score_detection
    UNION ALL SELECT 'carrier_scorecard', count(*), sum(spend) FROM carrier_scorecard
    UNION ALL SELECT 'client_scorecard', count(*), sum(spend) FROM client_scorecard
    UNION ALL SELECT 'service_migration', count(*), sum(savings) FROM migration_matrix
    UNION ALL SELECT 'packaging_by_client', count(*), sum(packaging_savings) FROM packaging_by_client
    UNION ALL SELECT 'rate_change_levers', count(*), sum(impact_usd) FROM rate_change_levers
    UNION ALL SELECT 'headline_stats', count(*), sum(value) FROM spend_review
)
