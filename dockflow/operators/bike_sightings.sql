-- One row per bike-list token; rows with no list give one null row.
SELECT uid, dt, CAST(pos - 1 AS INTEGER) AS pos, token,
       CASE WHEN regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS BIGINT) > 0
            THEN CAST(token AS BIGINT) END AS bike
FROM (
  SELECT uid, dt, unnest(string_split(bike_numbers, ',')) AS token,
         unnest(range(1, len(string_split(bike_numbers, ',')) + 1)) AS pos
  FROM station_snapshots WHERE bike_numbers IS NOT NULL AND bike_numbers <> ''
)
UNION ALL
SELECT uid, dt, NULL, NULL, NULL FROM station_snapshots WHERE bike_numbers IS NULL OR bike_numbers = ''
