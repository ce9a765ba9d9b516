-- Every valid bike: first and last sighting, crawls and places.
WITH tok AS (
  SELECT uid, dt, unnest(string_split(bike_numbers, ',')) AS token
  FROM station_snapshots WHERE bike_numbers IS NOT NULL AND bike_numbers <> ''
),
valid AS (
  SELECT uid, dt, CAST(token AS BIGINT) AS bike
  FROM tok WHERE regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS BIGINT) > 0
)
SELECT bike, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS crawls, count(DISTINCT uid) AS places
FROM valid GROUP BY bike
