SELECT 0 AS scope, invoice_line_id FROM accepted_lines
