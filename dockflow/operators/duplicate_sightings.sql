-- Bikes listed under two or more places in one crawl.
WITH tok AS (
  SELECT uid, dt, unnest(string_split(bike_numbers, ',')) AS token
  FROM station_snapshots WHERE bike_numbers IS NOT NULL AND bike_numbers <> ''
),
valid AS (
  SELECT DISTINCT dt, CAST(token AS BIGINT) AS bike, uid
  FROM tok WHERE regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS BIGINT) > 0
)
SELECT dt, bike, list_sort(list(uid)) AS places FROM valid GROUP BY dt, bike HAVING count(*) >= 2
