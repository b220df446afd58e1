SELECT tracking_id, actual_lb, dim_lb, billable_lb, additional_handling, large_package
FROM quoted_shipments
