FROM manifest_rows ANTI JOIN winning_amendments USING (tracking_id) WHERE status = 'accepted'
UNION ALL BY NAME
FROM valid_amendments
