-- Typed snapshots of the export followed by the legacy CSV lines, with their source.
WITH hdr AS (
  SELECT file,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1),
                        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS names
  FROM snapshot_csv_lines WHERE line_no = 1
),
dat AS (
  SELECT l.file, l.line, h.names, regexp_extract_all(',' || l.line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw
  FROM snapshot_csv_lines l JOIN hdr h USING (file) WHERE l.line_no > 1
),
vals AS (
  SELECT names, raw, line,
         list_transform(raw, lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')) AS v
  FROM dat
),
typed AS (
  SELECT TRY_CAST(v[list_position(names, 'uid')] AS BIGINT) AS uid,
         TRY_CAST(v[list_position(names, 'lat')] AS DOUBLE) AS lat,
         TRY_CAST(v[list_position(names, 'lng')] AS DOUBLE) AS lng,
         v[list_position(names, 'name')] AS name,
         v[list_position(names, 'number')] AS number,
         CASE WHEN regexp_full_match(v[list_position(names, 'bikes')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(v[list_position(names, 'bikes')] AS DOUBLE) END AS bikes,
         CASE WHEN regexp_full_match(v[list_position(names, 'bike_racks')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(v[list_position(names, 'bike_racks')] AS DOUBLE) END AS bike_racks,
         CASE WHEN regexp_full_match(v[list_position(names, 'free_racks')], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(v[list_position(names, 'free_racks')] AS DOUBLE) END AS free_racks,
         v[list_position(names, 'place_type')] AS place_type,
         coalesce(string_split(v[list_position(names, 'bike_numbers')], ','), CAST([] AS VARCHAR[])) AS bike_numbers,
         CAST(try_strptime(v[list_position(names, 'dt')], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS dt
  FROM vals
  WHERE len(raw) = len(names) AND list_sum(list_transform(raw, lambda f: length(f) + 1)) = length(line) + 1
),
export AS (
SELECT uid, lat, lng, name, number,
  CASE WHEN regexp_full_match(bikes, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(bikes AS DOUBLE) END AS bikes,
  CASE WHEN regexp_full_match(bike_racks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(bike_racks AS DOUBLE) END AS bike_racks,
  CASE WHEN regexp_full_match(free_racks, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(free_racks AS DOUBLE) END AS free_racks,
  place_type,
  CASE WHEN bike_numbers IS NULL OR bike_numbers = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(bike_numbers, ',') END AS bike_numbers,
  dt
FROM station_snapshots
)
SELECT *, 'export' AS source FROM export
UNION ALL
SELECT *, 'legacy' AS source FROM typed WHERE uid IS NOT NULL AND dt IS NOT NULL
