-- Rows per (location, item) after zero fill and exact-replay removal.
WITH deduped AS (
  SELECT DISTINCT coalesce(geographical_location_oid, 0) AS loc, coalesce(video_camera_oid, 0) AS cam,
         coalesce(detection_oid, 0) AS det, item_name, coalesce(timestamp_detected, 0) AS ts
  FROM detections
)
SELECT loc AS geographical_location_oid, item_name, count(*) AS item_count
FROM deduped GROUP BY loc, item_name
