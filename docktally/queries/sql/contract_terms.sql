SELECT tracking_id, service, carrier, mode, dim_divisor, month, discount_pct, fuel_pct,
    transit_days AS promised_days
FROM quoted_shipments
