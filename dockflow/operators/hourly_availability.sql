-- Hourly availability per station over distinct rows.
WITH avail AS (
  SELECT uid, date_trunc('hour', dt) AS dt,
    arg_min(CASE WHEN regexp_full_match(bike_racks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(bike_racks AS DOUBLE) END,
            (dt, CASE WHEN regexp_full_match(bike_racks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(bike_racks AS DOUBLE) END))
      FILTER (WHERE regexp_full_match(bike_racks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')) AS bike_racks,
    round_even(avg(CASE WHEN regexp_full_match(bikes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(bikes AS DOUBLE) END), 0) AS bikes
  FROM (SELECT DISTINCT * FROM station_snapshots) GROUP BY uid, date_trunc('hour', dt)
)
SELECT uid, dt, bike_racks, bikes FROM avail
