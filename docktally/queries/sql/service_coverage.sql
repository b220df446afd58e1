WITH requested AS (FROM @with_terms(accepted_shipments))
SELECT tracking_id, r.service AS requested_service, r.zone_ok, r.weight_ok, r.size_ok, r.covered, q.service
FROM @with_quote(requested) r JOIN quoted_shipments q USING (tracking_id)
