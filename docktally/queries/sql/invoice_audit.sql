SELECT invoice_line_id, tracking_id, invoice_date, carrier, service, billed_total, matched, client,
    month, expected_total, variance_usd, flag_duplicate_billing, flag_manifested_not_shipped,
    flag_dim_misapplication, flag_weight_discrepancy, flag_rate_variance, flag_fuel_percentage_error,
    flag_unearned_residential, flag_unearned_address_correction, flag_unearned_peak_surcharge,
    exception_type, recovery_usd, gsr_eligible, gsr_refund_usd
FROM audited_lines
