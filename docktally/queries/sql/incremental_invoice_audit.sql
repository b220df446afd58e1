WITH batched AS (SELECT invoice_line_id, date_trunc('quarter', invoice_date)::DATE AS batch_start FROM accepted_lines),
loaded AS (
    SELECT scope, invoice_line_id
    FROM batched JOIN (SELECT DISTINCT batch_start AS scope FROM batched) ON batch_start <= scope
)
SELECT invoice_line_id, batch_start, early.exception_type AS first_exception_type, a.exception_type,
    a.recovery_usd, a.gsr_refund_usd, early.exception_type <> a.exception_type AS revised
FROM batched JOIN audited_lines a USING (invoice_line_id) JOIN @audit_of(loaded) early USING (invoice_line_id)
WHERE early.scope = batch_start
