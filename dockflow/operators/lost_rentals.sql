-- Rentals and hours with and without bikes per place, weekday and hour. How
-- long a state lasts is found by comparing each crawl with all later ones.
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
events AS (
  SELECT uid, isodow(dt) - 1 AS dayofweek, hour(dt) AS hour, count(*) AS rentals FROM nxt
  WHERE uid <> -1 AND next_uid IS NOT NULL AND next_uid <> uid GROUP BY ALL
),
state AS (
  SELECT DISTINCT uid, dt, true AS stocked FROM valid
  UNION ALL
  SELECT DISTINCT uid, dt, false FROM station_snapshots s
  WHERE (bike_numbers IS NULL OR bike_numbers = '') AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.uid = s.uid AND v.dt = s.dt)
),
lasting AS (
  SELECT c.dt, coalesce(epoch_us((SELECT min(n.dt) FROM clock n WHERE n.month = c.month AND n.dt > c.dt) - c.dt), 0) AS us FROM clock c
),
timed AS (
  SELECT uid, isodow(dt) - 1 AS dayofweek, hour(dt) AS hour,
    coalesce(sum(us) FILTER (stocked), 0) / 3.6e9 AS stocked_hours, coalesce(sum(us) FILTER (NOT stocked), 0) / 3.6e9 AS empty_hours
  FROM state JOIN lasting USING (dt) GROUP BY ALL
)
SELECT uid, dayofweek::INT AS dayofweek, hour::INT AS hour, stocked_hours, empty_hours, coalesce(rentals, 0) AS rentals,
  CASE WHEN stocked_hours > 0 THEN coalesce(rentals, 0) / stocked_hours * empty_hours END AS lost_rentals
FROM timed LEFT JOIN events USING (uid, dayofweek, hour)
