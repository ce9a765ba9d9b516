-- Each bike's place at every clock crawl of its month; -1 when unlisted.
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
grid AS (SELECT c.dt, b.bike FROM clock c JOIN bikes b USING (month))
SELECT g.dt, g.bike, coalesce(v.uid, -1) AS uid
FROM grid g LEFT JOIN valid v ON v.dt = g.dt AND v.bike = g.bike
