SELECT tracking_id, billable_lb, published_base, base, acc_residential, acc_das,
    acc_additional_handling, acc_large_package, acc_address_correction, acc_peak, accessorials,
    fuel_pct, fuel, total
FROM quoted_shipments
