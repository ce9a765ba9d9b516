-- Gaps of more than 900 s between consecutive crawl times.
WITH t AS (SELECT DISTINCT dt FROM station_snapshots),
n AS (SELECT dt, lead(dt) OVER (ORDER BY dt) AS next_dt FROM t)
SELECT dt, next_dt, epoch(next_dt) - epoch(dt) AS gap_s,
       CAST(floor((epoch(next_dt) - epoch(dt) + 300) / 600) - 1 AS BIGINT) AS missing
FROM n WHERE next_dt IS NOT NULL AND epoch(next_dt) - epoch(dt) > 900
