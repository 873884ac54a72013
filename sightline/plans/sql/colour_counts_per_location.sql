-- Colours reported per location and object type, after exact-replay removal.
WITH d AS (SELECT DISTINCT * FROM detections),
w AS (SELECT geographical_location_oid, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS word, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('RED', 'GREEN', 'BLUE', 'BLACK', 'GREY', 'GRAY', 'WHITE', 'YELLOW', 'SILVER', 'ORANGE', 'BROWN'))[1] AS colour FROM d)
SELECT geographical_location_oid, CASE word WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE word END AS object_type,
       colour, count(*) AS sightings
FROM w WHERE colour IS NOT NULL GROUP BY 1, 2, 3
