-- Typed snapshots: counts as doubles when plain decimal numbers, lists split.
SELECT uid, lat, lng, name, number,
  CASE WHEN regexp_full_match(bikes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(bikes AS DOUBLE) END AS bikes,
  CASE WHEN regexp_full_match(bike_racks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(bike_racks AS DOUBLE) END AS bike_racks,
  CASE WHEN regexp_full_match(free_racks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(free_racks AS DOUBLE) END AS free_racks,
  place_type,
  CASE WHEN bike_numbers IS NULL OR bike_numbers = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(bike_numbers, ',') END AS bike_numbers,
  dt
FROM station_snapshots
