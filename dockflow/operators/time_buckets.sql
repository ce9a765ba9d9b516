-- Each distinct crawl time with its hour, day, month and row count.
SELECT dt, date_trunc('hour', dt) AS hour_start, CAST(dt AS DATE) AS D, strftime(dt, '%Y%m') AS month,
       count(*) AS rows
FROM station_snapshots GROUP BY dt
