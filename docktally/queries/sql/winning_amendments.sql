FROM manifest_amendments
QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY amended_at DESC, amendment_id DESC) = 1
