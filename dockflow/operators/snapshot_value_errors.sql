-- Count values that are not plain decimal numbers, per month, column and value.
WITH cells AS (
  SELECT strftime(dt, '%Y%m') AS month, 'bikes' AS "column", bikes AS value FROM station_snapshots
  UNION ALL SELECT strftime(dt, '%Y%m'), 'bike_racks', bike_racks FROM station_snapshots
  UNION ALL SELECT strftime(dt, '%Y%m'), 'free_racks', free_racks FROM station_snapshots
)
SELECT month, "column", value, count(*) AS rows FROM cells
WHERE value IS NOT NULL AND NOT regexp_full_match(value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
GROUP BY ALL
