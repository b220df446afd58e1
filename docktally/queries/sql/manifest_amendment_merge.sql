SELECT tracking_id, NULL::BIGINT AS amendment_id, ship_date, client, service, billable_lb,
    expected_total, delivered_late
FROM rate_manifest ANTI JOIN winning_amendments USING (tracking_id)
UNION ALL
SELECT tracking_id, w.amendment_id, q.ship_date, q.client, q.service, q.billable_lb,
    q.total_cents / 100, coalesce(q.actual_days > q.transit_days, false)
FROM @on_service_used(valid_amendments) q JOIN winning_amendments w USING (tracking_id)
