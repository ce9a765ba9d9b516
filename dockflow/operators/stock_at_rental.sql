-- Every rental with the latest known report of its place, found by comparing
-- it with all earlier ones.
WITH tok AS (
  SELECT uid, dt, unnest(string_split(bike_numbers, ',')) AS token
  FROM station_snapshots WHERE bike_numbers IS NOT NULL AND bike_numbers <> ''
),
valid AS (
  SELECT DISTINCT uid, dt, CAST(token AS BIGINT) AS bike
  FROM tok WHERE regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS BIGINT) > 0
),
clock AS (
  SELECT DISTINCT dt, strftime(dt, '%Y%m') AS month FROM (
    SELECT dt FROM valid UNION
    SELECT dt FROM station_snapshots WHERE bike_numbers IS NULL OR bike_numbers = '')
),
bikes AS (SELECT DISTINCT strftime(dt, '%Y%m') AS month, bike FROM valid),
grid AS (SELECT c.dt, c.month, b.bike FROM clock c JOIN bikes b USING (month)),
pos AS (
  SELECT g.dt, g.month, g.bike, coalesce(v.uid, -1) AS uid
  FROM grid g LEFT JOIN valid v ON v.dt = g.dt AND v.bike = g.bike
),
nxt AS (SELECT *, lead(uid) OVER (PARTITION BY month, bike ORDER BY dt, uid) AS next_uid FROM pos),
rentals AS (
  SELECT dt, bike, uid FROM nxt WHERE uid <> -1 AND next_uid IS NOT NULL AND next_uid <> uid
),
known_bikes AS (
  SELECT uid, dt, bikes FROM station_snapshots
  WHERE bikes = '5+' OR regexp_full_match(bikes, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  QUALIFY row_number() OVER (PARTITION BY uid, dt ORDER BY coalesce(TRY_CAST(bikes AS DOUBLE), 'infinity'::DOUBLE), bikes) = 1
),
known_racks AS (
  SELECT uid, dt, min(CAST(free_racks AS DOUBLE)) AS free_racks FROM station_snapshots
  WHERE regexp_full_match(free_racks, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') GROUP BY ALL
)
SELECT r.dt, r.bike, r.uid, b.bikes, b.dt AS bikes_dt, f.free_racks, f.dt AS free_racks_dt
FROM rentals r
LEFT JOIN known_bikes b ON b.uid = r.uid AND b.dt = (SELECT max(k.dt) FROM known_bikes k WHERE k.uid = r.uid AND k.dt <= r.dt)
LEFT JOIN known_racks f ON f.uid = r.uid AND f.dt = (SELECT max(k.dt) FROM known_racks k WHERE k.uid = r.uid AND k.dt <= r.dt)
