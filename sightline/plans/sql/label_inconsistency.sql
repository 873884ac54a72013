-- Tracked objects whose sightings name two or more object types.
WITH w AS (SELECT detection_oid, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS word FROM detections WHERE detection_oid IS NOT NULL),
t AS (SELECT detection_oid, CASE word WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE word END AS ty FROM w)
SELECT detection_oid, list_sort(list(DISTINCT ty) FILTER (WHERE ty IS NOT NULL)) AS object_types, count(*) AS sightings
FROM t GROUP BY detection_oid HAVING count(DISTINCT ty) >= 2
