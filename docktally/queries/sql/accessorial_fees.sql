SELECT tracking_id, acc_residential, acc_das, acc_additional_handling, acc_large_package,
    acc_address_correction, acc_peak, accessorials
FROM quoted_shipments
