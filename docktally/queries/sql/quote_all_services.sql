SELECT tracking_id, service, carrier, covered AS feasible, IF(covered, total, NULL) AS cost,
    transit_days, service = current_service AS is_current
FROM service_quotes
