WITH fills AS (SELECT cube_utilization * 100 AS pct FROM dim_exposure WHERE cube_utilization IS NOT NULL),
span AS (
    SELECT IF(min(pct) = max(pct), 0.5, 0) AS margin, min(pct) - margin AS low, max(pct) + margin AS high,
        avg(pct) AS mean_pct
    FROM fills
    HAVING count(*) > 0
),
edges AS (
    SELECT bin::INT AS bin, low + (bin - 1) * ((high - low) / 28) AS lower_pct,
        IF(bin = 28, high, low + bin * ((high - low) / 28)) AS upper_pct, mean_pct
    FROM (SELECT *, unnest(range(1, 29)) AS bin FROM span)
)
SELECT bin, lower_pct, upper_pct,
    (SELECT count(*) FROM fills WHERE pct >= lower_pct AND (pct < upper_pct OR bin = 28)) AS shipments,
    mean_pct
FROM edges
