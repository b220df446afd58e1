SELECT invoice_line_id, substr(flag, 6) AS rule, tracking_id, carrier, ship_date
FROM matched_lines
UNPIVOT (broken FOR flag IN (
    flag_unearned_residential, flag_unearned_address_correction, flag_unearned_peak_surcharge
))
WHERE broken
