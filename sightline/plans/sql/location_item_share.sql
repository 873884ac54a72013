-- Share of each item label among a location's replay-free detections.
WITH deduped AS (
  SELECT DISTINCT coalesce(geographical_location_oid, 0) AS loc, coalesce(video_camera_oid, 0) AS cam,
         coalesce(detection_oid, 0) AS det, item_name, coalesce(timestamp_detected, 0) AS ts
  FROM detections
), counted AS (
  SELECT loc, item_name, count(*) AS n FROM deduped GROUP BY loc, item_name
)
SELECT loc AS geographical_location_oid, item_name, n AS item_count,
       sum(n) OVER (PARTITION BY loc) AS location_count,
       n / sum(n) OVER (PARTITION BY loc) AS share
FROM counted
