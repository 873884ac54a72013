-- Labels naming no standard object type, after exact-replay removal.
WITH d AS (SELECT DISTINCT * FROM detections WHERE item_name IS NOT NULL),
w AS (SELECT *, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS word FROM d)
SELECT item_name, count(*) AS sightings, count(DISTINCT detection_oid) AS objects,
       count(DISTINCT geographical_location_oid) AS locations
FROM w WHERE word IS NULL GROUP BY item_name
