-- Stay count, mean and maximum stay minutes per place.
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
ordered AS (SELECT *, row_number() OVER (PARTITION BY bike ORDER BY dt, uid) AS rn FROM pos),
runs AS (SELECT *, rn - row_number() OVER (PARTITION BY bike, uid ORDER BY dt, uid) AS grp FROM ordered),
stays AS (
  SELECT bike, uid, min(dt) AS from_dt, max(dt) AS to_dt, count(*) AS crawls
  FROM runs WHERE uid <> -1 GROUP BY bike, uid, grp
)
SELECT uid, count(*) AS stays, avg((epoch(to_dt) - epoch(from_dt)) / 60.0) AS mean_minutes,
       max((epoch(to_dt) - epoch(from_dt)) / 60.0) AS max_minutes
FROM stays GROUP BY uid
