-- Spells of 30 minutes or more in which a station listed no bikes.
WITH crawls AS (
  SELECT uid, dt, bool_and(coalesce(bike_numbers, '') = '') AS empty
  FROM station_snapshots WHERE place_type = '0' GROUP BY ALL
), starts AS (
  SELECT uid, dt FROM crawls QUALIFY empty AND lag(empty) OVER (PARTITION BY uid ORDER BY dt) IS DISTINCT FROM true
), spells AS (
  SELECT uid, dt AS empty_since, (SELECT min(c.dt) FROM crawls c WHERE c.uid = s.uid AND c.dt > s.dt AND NOT c.empty) AS bikes_back
  FROM starts s
)
SELECT * FROM spells
WHERE coalesce(bikes_back, (SELECT max(dt) FROM crawls)) - empty_since >= INTERVAL 30 MINUTE
