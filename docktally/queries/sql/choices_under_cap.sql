-- The choices in $1 after carrier $2 is capped at the share $3.
WITH alternative AS (
    SELECT tracking_id, service, carrier, transit_days, total, total_cents
    FROM service_quotes
    WHERE covered AND transit_days <= current_transit AND carrier <> $2
    QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY total, service_ord) = 1
),
queue AS (
    SELECT a.*, row_number() OVER (
        ORDER BY p.current_carrier = $2 DESC, round(a.total - c.total, 6) DESC NULLS FIRST, c.tracking_id
    ) AS place
    FROM $1 c
    JOIN shipped_parcels p ON p.tracking_id = c.tracking_id
    LEFT JOIN alternative a ON a.tracking_id = c.tracking_id
    WHERE c.carrier = $2
),
moved AS (
    SELECT * EXCLUDE (place) FROM queue
    WHERE service IS NOT NULL AND place > floor($3 * (SELECT count(*) FROM shipped_parcels))
)
FROM moved UNION ALL FROM $1 ANTI JOIN moved USING (tracking_id)
