-- Per station and day: crawls and crawls at which the station listed no bikes.
WITH c AS (
  SELECT uid, dt, bool_and(bike_numbers IS NULL OR bike_numbers = '') AS empty
  FROM station_snapshots WHERE place_type = '0' GROUP BY uid, dt
)
SELECT uid, CAST(dt AS DATE) AS D, count(*) AS crawls, CAST(sum(CAST(empty AS INTEGER)) AS BIGINT) AS empty_crawls,
       sum(CAST(empty AS INTEGER)) / count(*) AS empty_share
FROM c GROUP BY uid, CAST(dt AS DATE)
