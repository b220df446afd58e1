SELECT invoice_line_id, tracking_id, carrier, service, billed_weight_lb, billable_lb,
    billed_weight_lb - billable_lb AS excess_lb,
    IF(flag_dim_misapplication, 'dim_misapplication', 'weight_discrepancy') AS rule
FROM audited_lines
WHERE overbilled
