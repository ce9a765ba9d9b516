-- Distinct export rows with their number of copies.
SELECT uid, lat, lng, name, number, bikes, bike_racks, free_racks, place_type, bike_numbers, dt,
       count(*) AS copies
FROM station_snapshots
GROUP BY uid, lat, lng, name, number, bikes, bike_racks, free_racks, place_type, bike_numbers, dt
