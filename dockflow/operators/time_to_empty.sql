WITH crawls AS (
    SELECT uid, dt, bool_and(coalesce(bike_numbers, '') = '') AS empty
    FROM station_snapshots WHERE place_type = '0' GROUP BY ALL
), firsts AS (
    SELECT uid, date_trunc('hour', dt) AS h, min(dt) AS dt FROM crawls GROUP BY ALL
), spells AS (
    SELECT f.uid, hour(f.dt) AS hour,
        (SELECT min(e.dt) FROM crawls e WHERE e.uid = f.uid AND e.dt > f.dt AND e.empty) AS ends,
        (SELECT max(e.dt) FROM crawls e WHERE e.uid = f.uid) AS last_dt, f.dt
    FROM firsts f JOIN crawls c ON c.uid = f.uid AND c.dt = f.dt AND NOT c.empty
), timed AS (
    SELECT uid, hour, ends IS NOT NULL AS emptied, epoch_us(coalesce(ends, last_dt) - dt) / 60e6 AS minutes FROM spells
), steps AS (
    SELECT DISTINCT t.uid, t.hour, t.minutes,
        1 - (SELECT count(*) FROM timed o WHERE o.uid = t.uid AND o.hour = t.hour AND o.emptied AND o.minutes = t.minutes)
          / (SELECT count(*) FROM timed o WHERE o.uid = t.uid AND o.hour = t.hour AND o.minutes >= t.minutes) AS stay
    FROM timed t WHERE t.emptied
), curve AS (
    SELECT uid, hour, minutes, (SELECT product(o.stay) FROM steps o WHERE o.uid = s.uid AND o.hour = s.hour AND o.minutes <= s.minutes) AS survival
    FROM steps s
)
SELECT t.uid, t.hour::INT AS hour, count(*) AS spells, count(*) FILTER (emptied) AS emptied,
    (SELECT min(minutes) FROM curve c WHERE c.uid = t.uid AND c.hour = t.hour AND survival <= 0.5 + 1e-9) AS median_minutes,
    coalesce((SELECT min(survival) FROM curve c WHERE c.uid = t.uid AND c.hour = t.hour AND minutes <= 720), 1.0) AS lasts_12h
FROM timed t GROUP BY t.uid, t.hour
