-- Replay-free rows per location, object type and one-hour window starting every 15 minutes.
WITH d AS (SELECT DISTINCT * FROM detections WHERE timestamp_detected IS NOT NULL),
w AS (SELECT geographical_location_oid, timestamp_detected, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS word FROM d),
s AS (
  SELECT geographical_location_oid, CASE word WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE word END AS object_type,
         timestamp_detected - (timestamp_detected % 900000 + 900000) % 900000 AS slice
  FROM w
)
SELECT geographical_location_oid, object_type, slice - k * 900000 AS window_start_ms, count(*) AS sightings
FROM s, (SELECT unnest([0, 1, 2, 3]) AS k) ks
GROUP BY 1, 2, 3
