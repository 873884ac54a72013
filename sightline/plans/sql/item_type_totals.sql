-- Rows and distinct tracked objects per object type, after exact-replay removal.
WITH d AS (SELECT DISTINCT * FROM detections),
w AS (SELECT detection_oid, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS word FROM d)
SELECT CASE word WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE word END AS object_type, count(*) AS sightings,
       count(DISTINCT detection_oid) AS objects
FROM w GROUP BY 1
