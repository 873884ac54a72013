-- The majority object type per tracked object, ties to the alphabetically first.
WITH d AS (SELECT DISTINCT * FROM detections WHERE detection_oid IS NOT NULL),
w AS (SELECT detection_oid, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS word FROM d),
t AS (SELECT detection_oid, CASE word WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE word END AS ty FROM w),
per AS (SELECT detection_oid, ty, count(*) AS n FROM t GROUP BY 1, 2),
best AS (
  SELECT detection_oid, ty FROM (
    SELECT detection_oid, ty, row_number() OVER (PARTITION BY detection_oid ORDER BY n DESC, ty ASC) AS rn
    FROM per WHERE ty IS NOT NULL) WHERE rn = 1
)
SELECT p.detection_oid, b.ty AS object_type, coalesce(sum(n) FILTER (WHERE p.ty IS NOT NULL), 0) AS typed_rows,
       sum(n) AS sightings
FROM per p LEFT JOIN best b ON p.detection_oid = b.detection_oid
GROUP BY p.detection_oid, b.ty
