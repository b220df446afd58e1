SELECT * EXCLUDE (copies, status) FROM manifest_rows WHERE status = 'accepted'
