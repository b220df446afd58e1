WITH RECURSIVE remaining AS (
    SELECT 1 AS scope, service, invoice_line_id FROM matched_lines WHERE overbilled
    UNION ALL
    SELECT r.scope + 1, r.service, r.invoice_line_id
    FROM remaining r JOIN @learned_from(remaining) l ON l.service = r.service
    WHERE NOT list_contains(l.explained, r.invoice_line_id)
)
FROM @learned_from(remaining)
