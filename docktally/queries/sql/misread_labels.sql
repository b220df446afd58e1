SELECT invoice_line_id, l.tracking_id, l.carrier, billed_total, m.tracking_id AS likely_tracking_id,
    m.client, round(billed_total - m.expected_total, 2) AS variance_usd
FROM reconcile_lines l
JOIN rate_manifest m ON upper(trim(m.tracking_id, ' ')) = upper(trim(l.tracking_id, ' '))
WHERE NOT matched
QUALIFY count(*) OVER (PARTITION BY invoice_line_id) = 1
