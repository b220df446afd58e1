SELECT * EXCLUDE (copies, status) FROM invoice_rows WHERE status = 'accepted'
