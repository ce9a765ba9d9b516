-- Typed snapshot rows of every valid unarchived page: one per place of the
-- first region named CityBike Metro; crawl time from the page name.
WITH lines AS (
  SELECT fname,
         list_filter(string_split(html, chr(10)), lambda x: contains(x, 'var CITYBIKE_PLACES_DB = ''')) AS hits
  FROM crawl_pages
),
cap AS (
  SELECT fname,
         replace(regexp_extract(string_split(hits[1], 'var CITYBIKE_PLACES_DB = ''')[-1], '^(.*)'';', 1, 's'),
                 'Lemaire\''a', 'Lemairea') AS payload
  FROM lines WHERE len(hits) > 0
),
arr AS (
  SELECT fname, json_extract(payload, '$[*]') AS elems
  FROM cap WHERE payload <> '' AND json_valid(payload) AND json_type(payload) = 'ARRAY'
),
ok AS (
  SELECT fname,
         list_filter(elems, lambda e: json_extract_string(e, '$.region_info.name') = 'CityBike Metro')[1] AS wanted,
         try_strptime(substr(fname, 1, 8) || substr(fname, 10, 6), '%Y%m%d%H%M%S') AS dt
  FROM arr
  WHERE len(list_filter(elems, lambda e: json_type(e, '$.region_info') IS DISTINCT FROM 'OBJECT')) = 0
),
places AS (
  SELECT dt, unnest(json_extract(wanted, '$.places[*]')) AS p
  FROM ok WHERE wanted IS NOT NULL AND dt IS NOT NULL AND json_type(wanted, '$.places') = 'ARRAY'
)
SELECT TRY_CAST(json_extract_string(p, '$.uid') AS BIGINT) AS uid,
       TRY_CAST(json_extract_string(p, '$.lat') AS DOUBLE) AS lat,
       TRY_CAST(json_extract_string(p, '$.lng') AS DOUBLE) AS lng,
       json_extract_string(p, '$.name') AS name,
       json_extract_string(p, '$.number') AS number,
       CASE WHEN regexp_full_match(json_extract_string(p, '$.bikes'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(json_extract_string(p, '$.bikes') AS DOUBLE) END AS bikes,
       CASE WHEN regexp_full_match(json_extract_string(p, '$.bike_racks'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(json_extract_string(p, '$.bike_racks') AS DOUBLE) END AS bike_racks,
       CASE WHEN regexp_full_match(json_extract_string(p, '$.free_racks'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(json_extract_string(p, '$.free_racks') AS DOUBLE) END AS free_racks,
       json_extract_string(p, '$.place_type') AS place_type,
       coalesce(json_extract_string(p, '$.bike_numbers[*]'), CAST([] AS VARCHAR[])) AS bike_numbers,
       CAST(dt AS TIMESTAMP) AS dt
FROM places
