-- Clock crawls (rows listing a valid bike or no bikes) with the next clock
-- crawl of the same calendar month.
WITH tok AS (
  SELECT dt, unnest(string_split(bike_numbers, ',')) AS token
  FROM station_snapshots WHERE bike_numbers IS NOT NULL AND bike_numbers <> ''
),
clock AS (
  SELECT dt FROM tok WHERE regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS BIGINT) > 0
  UNION
  SELECT dt FROM station_snapshots WHERE bike_numbers IS NULL OR bike_numbers = ''
)
SELECT dt, strftime(dt, '%Y%m') AS month,
       lead(dt) OVER (PARTITION BY strftime(dt, '%Y%m') ORDER BY dt) AS next_dt
FROM clock
