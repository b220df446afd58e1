SELECT service, zone, weight_lb::INT AS weight_lb, carrier, mode,
    greatest(rate_a * 0.92e0, rate_a + rate_b * (zone - 2) + weight_lb * (rate_c + rate_d * (zone - 2)))
        AS published_base,
    transit_days
FROM (SELECT *, unnest(range(1, max_weight + 1)) AS weight_lb FROM carrier_services)
JOIN transit_times USING (service)
