-- Hourly rentals with calendar fields.
WITH tok AS (
  SELECT uid, dt, unnest(string_split(bike_numbers, ',')) AS token
  FROM station_snapshots WHERE bike_numbers IS NOT NULL AND bike_numbers <> ''
),
valid AS (
  SELECT DISTINCT uid, dt, CAST(token AS BIGINT) AS bike
  FROM tok WHERE regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS BIGINT) > 0
),
empty AS (SELECT DISTINCT uid, dt FROM station_snapshots WHERE bike_numbers IS NULL OR bike_numbers = ''),
clock AS (
  SELECT DISTINCT dt, strftime(dt, '%Y%m') AS month FROM (SELECT dt FROM valid UNION SELECT dt FROM empty)
),
bikes AS (SELECT DISTINCT strftime(dt, '%Y%m') AS month, bike FROM valid),
grid AS (SELECT c.dt, c.month, b.bike FROM clock c JOIN bikes b USING (month)),
pos AS (
  SELECT g.dt, g.month, g.bike, coalesce(v.uid, -1) AS uid
  FROM grid g LEFT JOIN valid v ON v.dt = g.dt AND v.bike = g.bike
),
nxt AS (SELECT *, lead(uid) OVER (PARTITION BY month, bike ORDER BY dt, uid) AS next_uid FROM pos),
flags AS (
  SELECT uid, date_trunc('hour', dt) AS hr,
         CASE WHEN next_uid IS NOT NULL AND next_uid <> uid THEN 1 ELSE 0 END AS r
  FROM nxt WHERE uid <> -1
  UNION ALL
  SELECT uid, date_trunc('hour', dt), 0 FROM empty WHERE uid <> -1
),
hourly AS (SELECT hr AS dt, uid, CAST(sum(r) AS BIGINT) AS rent_count FROM flags GROUP BY hr, uid)
SELECT uid, dt, rent_count, CAST(dt AS DATE) AS D, CAST(month(dt) AS INTEGER) AS month, CAST(isodow(dt) - 1 AS INTEGER) AS dayofweek, CAST(hour(dt) AS INTEGER) AS hour, CAST(weekofyear(dt) AS INTEGER) AS weeknum FROM hourly
