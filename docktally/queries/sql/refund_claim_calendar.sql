SELECT d.carrier, deadline,
    count(*) FILTER (invoice_date + 15 = deadline) AS claims_due,
    round(sum(gsr_refund_usd) FILTER (invoice_date + 15 = deadline), 2) AS due_usd,
    count(*) AS open_claims,
    round(sum(gsr_refund_usd), 2) AS open_usd
FROM (SELECT DISTINCT carrier, invoice_date + 15 AS deadline FROM service_failure_refund) d
JOIN service_failure_refund c ON c.carrier = d.carrier AND deadline BETWEEN invoice_date AND invoice_date + 15
GROUP BY ALL
