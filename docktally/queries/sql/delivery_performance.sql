SELECT service, zone, month, service_guaranteed, promised_days,
    count(*) AS shipments,
    count(actual_days) AS delivered,
    count(*) FILTER (delivered_late) AS late,
    1 - count(*) FILTER (delivered_late) / count(*) AS on_time,
    avg(actual_days - promised_days) FILTER (delivered_late) AS avg_days_late
FROM rate_manifest
GROUP BY ALL
