-- Per location, replay-free rows of each object type side by side.
WITH d AS (SELECT DISTINCT * FROM detections),
w AS (SELECT geographical_location_oid, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS word FROM d),
t AS (SELECT geographical_location_oid, CASE word WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE word END AS ty FROM w)
SELECT geographical_location_oid,
       count(*) FILTER (WHERE ty = 'LUGGAGE') AS luggage, count(*) FILTER (WHERE ty = 'BACKPACK') AS backpack,
       count(*) FILTER (WHERE ty = 'TRASHBIN') AS trashbin, count(*) FILTER (WHERE ty = 'TROLLEY') AS trolley,
       count(*) FILTER (WHERE ty = 'BICYCLE') AS bicycle, count(*) FILTER (WHERE ty IS NULL) AS other,
       count(*) AS total
FROM t GROUP BY 1
