-- For each valid unarchived page with places, which of the ten expected place
-- keys occur in any of its place objects.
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
         list_filter(elems, lambda e: json_extract_string(e, '$.region_info.name') = 'CityBike Metro')[1] AS wanted
  FROM arr
  WHERE len(list_filter(elems, lambda e: json_type(e, '$.region_info') IS DISTINCT FROM 'OBJECT')) = 0
    AND try_strptime(substr(fname, 1, 8) || substr(fname, 10, 6), '%Y%m%d%H%M%S') IS NOT NULL
),
keys AS (
  SELECT fname, list_distinct(flatten(list_transform(json_extract(wanted, '$.places[*]'), lambda p: json_keys(p)))) AS k
  FROM ok WHERE json_array_length(wanted, '$.places') > 0
)
SELECT fname, unnest(['uid', 'lat', 'lng', 'name', 'number', 'bikes', 'bike_racks', 'free_racks', 'place_type',
                      'bike_numbers']) AS "column",
       list_contains(k, "column") AS present
FROM keys
