-- Accepted shipments on the service used, with what they cost and promise today.
SELECT a.* REPLACE (q.service AS service),
    q.service AS current_service, q.carrier AS current_carrier,
    q.total_cents AS current_cents, q.transit_days AS current_transit
FROM accepted_shipments a JOIN quoted_shipments q USING (tracking_id)
