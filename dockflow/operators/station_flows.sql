-- Trips between places with the lower-median duration (dense grid, whole-table clock).
WITH tok AS (
  SELECT uid, dt, unnest(string_split(bike_numbers, ',')) AS token
  FROM station_snapshots WHERE bike_numbers IS NOT NULL AND bike_numbers <> ''
),
valid AS (
  SELECT DISTINCT uid, dt, CAST(token AS BIGINT) AS bike
  FROM tok WHERE regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS BIGINT) > 0
),
clock AS (
  SELECT DISTINCT dt FROM (
    SELECT dt FROM valid UNION
    SELECT dt FROM station_snapshots WHERE bike_numbers IS NULL OR bike_numbers = '')
),
bikes AS (SELECT DISTINCT bike FROM valid),
grid AS (SELECT c.dt, b.bike FROM clock c CROSS JOIN bikes b),
pos AS (
  SELECT g.dt, g.bike, coalesce(v.uid, -1) AS uid
  FROM grid g LEFT JOIN valid v ON v.dt = g.dt AND v.bike = g.bike
),
nxt AS (
  SELECT *, lead(uid) OVER w AS next_uid,
    first_value(CASE WHEN uid <> -1 THEN uid END IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS to_uid,
    first_value(CASE WHEN uid <> -1 THEN dt END IGNORE NULLS) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS to_dt
  FROM pos WINDOW w AS (PARTITION BY bike ORDER BY dt, uid)
)
SELECT uid AS from_uid, to_uid, count(*) AS trips,
       CAST(quantile_disc((epoch(to_dt) - epoch(dt)) / 60.0, 0.5) AS DOUBLE) AS median_minutes
FROM nxt
WHERE uid <> -1 AND next_uid IS NOT NULL AND next_uid <> uid AND to_uid IS NOT NULL
GROUP BY uid, to_uid
