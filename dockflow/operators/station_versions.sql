-- Versions of each station's name and racks, with the rentals in each by a
-- range comparison.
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
crawls AS (
  SELECT uid, dt, name, CAST(bike_racks AS DOUBLE) AS bike_racks FROM station_snapshots
  WHERE place_type = '0' AND regexp_full_match(bike_racks, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
  QUALIFY row_number() OVER (PARTITION BY uid, dt ORDER BY name NULLS FIRST, CAST(bike_racks AS DOUBLE)) = 1
),
told AS (
  SELECT *, lower(trim(name)) AS n, lag(lower(trim(name))) OVER w AS last_n, lag(bike_racks) OVER w AS last_racks, lag(dt) OVER w AS last_dt
  FROM crawls WINDOW w AS (PARTITION BY uid ORDER BY dt)
),
versions AS (
  SELECT uid, dt AS valid_from, lead(dt) OVER (PARTITION BY uid ORDER BY dt) AS valid_to, name, bike_racks
  FROM told WHERE last_dt IS NULL OR n IS DISTINCT FROM last_n OR bike_racks <> last_racks
)
SELECT v.*, (SELECT count(*) FROM rentals r WHERE r.uid = v.uid AND r.dt >= v.valid_from AND (v.valid_to IS NULL OR r.dt < v.valid_to)) AS rentals
FROM versions v
