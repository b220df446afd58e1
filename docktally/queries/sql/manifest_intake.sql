SELECT tracking_id, ship_date, client, service, manifest_weight_lb, copies, status FROM manifest_rows
