WITH placed AS (
    SELECT uid, lat, lng FROM station_snapshots
    WHERE place_type = '0' AND lat IS NOT NULL AND lng IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY dt DESC, lat, lng) = 1
), pairs AS (
    SELECT a.uid, b.uid AS near_uid,
        2 * 6371000 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
            + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2))) AS metres
    FROM placed a, placed b WHERE a.uid <> b.uid
), crawls AS (
    SELECT uid, dt, bool_and(coalesce(bike_numbers, '') = '') AS empty
    FROM station_snapshots WHERE place_type = '0' GROUP BY ALL
)
SELECT p.uid, p.near_uid, p.metres, count(o.dt) AS empty_crawls, count(o.dt) FILTER (NOT o.empty) AS had_bikes
FROM pairs p
LEFT JOIN crawls c ON c.uid = p.uid AND c.empty
LEFT JOIN crawls o ON o.uid = p.near_uid AND o.dt = c.dt
WHERE p.metres <= 1000
GROUP BY ALL
