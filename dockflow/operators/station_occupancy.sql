-- Daily fill ratio, empty and full hours per station (from hourly availability).
WITH avail AS (
  SELECT uid, date_trunc('hour', dt) AS dt,
    arg_min(CASE WHEN regexp_full_match(bike_racks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(bike_racks AS DOUBLE) END,
            (dt, CASE WHEN regexp_full_match(bike_racks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(bike_racks AS DOUBLE) END))
      FILTER (WHERE regexp_full_match(bike_racks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bike_racks,
    round_even(avg(CASE WHEN regexp_full_match(bikes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(bikes AS DOUBLE) END), 0) AS bikes
  FROM (SELECT DISTINCT * FROM station_snapshots) GROUP BY uid, date_trunc('hour', dt)
)
SELECT uid, CAST(dt AS DATE) AS D, count(*) AS hours,
       avg(CASE WHEN bikes IS NOT NULL AND bike_racks > 0 THEN bikes / bike_racks END) AS mean_fill,
       CAST(sum(CASE WHEN bikes = 0 THEN 1 ELSE 0 END) AS BIGINT) AS empty_hours,
       CAST(sum(CASE WHEN bikes IS NOT NULL AND bike_racks > 0 AND bikes >= bike_racks THEN 1 ELSE 0 END) AS BIGINT) AS full_hours
FROM avail GROUP BY uid, CAST(dt AS DATE)
