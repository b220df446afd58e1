-- Each distinct invoice line with its number of copies and its status.
SELECT *,
    CASE
        WHEN invoice_date IS NULL OR carrier IS NULL OR service IS NULL
            OR billed_weight_lb IS NULL OR billed_base IS NULL OR billed_accessorials IS NULL
            OR billed_fuel IS NULL OR billed_total IS NULL OR billed_residential IS NULL
            OR billed_address_correction IS NULL OR billed_peak IS NULL
            OR shipped_scan IS NULL THEN 'missing_value'
        WHEN len([
            x FOR x IN [billed_weight_lb, billed_base, billed_accessorials, billed_fuel, billed_total]
            IF x < 0 OR NOT isfinite(x)
        ]) > 0 THEN 'bad_amount'
        WHEN NOT EXISTS (FROM carrier_services s WHERE s.carrier = l.carrier AND s.service = l.service)
            OR billed_residential NOT IN (0, 1) OR billed_address_correction NOT IN (0, 1)
            OR billed_peak NOT IN (0, 1) THEN 'unknown_code'
        ELSE 'accepted'
    END AS status
FROM (SELECT *, count(*) AS copies FROM invoice_lines GROUP BY ALL) l
