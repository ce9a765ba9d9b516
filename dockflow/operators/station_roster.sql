-- One current record per place.
WITH last AS (SELECT uid, max(dt) AS last_dt FROM station_snapshots GROUP BY uid),
at_last AS (
  SELECT s.uid, min(s.name) AS name, min(s.number) AS number, min(s.place_type) AS place_type
  FROM station_snapshots s JOIN last l ON s.uid = l.uid AND s.dt = l.last_dt GROUP BY s.uid
),
racks AS (
  SELECT uid, CAST(bike_racks AS DOUBLE) AS r, dt FROM station_snapshots
  WHERE regexp_full_match(bike_racks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
last_racks AS (SELECT uid, arg_max(r, (dt, r)) AS bike_racks FROM racks GROUP BY uid)
SELECT a.uid, a.first_dt, a.last_dt, a.crawls, t.name, t.number, t.place_type, a.names, lr.bike_racks
FROM (
  SELECT uid, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS crawls,
         count(DISTINCT lower(regexp_replace(name, '^\s+|\s+$', '', 'g'))) AS names
  FROM station_snapshots GROUP BY uid
) a
JOIN at_last t USING (uid)
LEFT JOIN last_racks lr USING (uid)
