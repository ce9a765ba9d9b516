-- Distinct rows whose numeric bike count differs from the listed bikes.
SELECT DISTINCT uid, dt, name,
       CAST(CASE WHEN bike_numbers IS NULL OR bike_numbers = '' THEN 0
                 ELSE len(string_split(bike_numbers, ',')) END AS BIGINT) AS listed,
       CAST(bikes AS DOUBLE) AS reported
FROM (SELECT DISTINCT * FROM station_snapshots)
WHERE regexp_full_match(bikes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND CAST(bikes AS DOUBLE) <> CASE WHEN bike_numbers IS NULL OR bike_numbers = '' THEN 0
                                    ELSE len(string_split(bike_numbers, ',')) END
