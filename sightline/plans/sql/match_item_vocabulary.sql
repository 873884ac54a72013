-- Every detection with the standard object type its label names.
WITH w AS (SELECT *, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS word FROM detections)
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected,
       CASE word WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE word END AS object_type
FROM w
