-- Latest row per place: greatest dt, then smallest (name, bike_numbers), nulls first.
SELECT uid, dt, name, bikes, bike_racks, free_racks, bike_numbers FROM (
  SELECT *, row_number() OVER (PARTITION BY uid ORDER BY dt DESC, name ASC NULLS FIRST,
                               bike_numbers ASC NULLS FIRST) AS rn
  FROM station_snapshots
) WHERE rn = 1
