-- Full ranking of item labels per location with counts; ties share a rank, gaps follow.
WITH deduped AS (
  SELECT DISTINCT coalesce(geographical_location_oid, 0) AS loc, coalesce(video_camera_oid, 0) AS cam,
         coalesce(detection_oid, 0) AS det, item_name, coalesce(timestamp_detected, 0) AS ts
  FROM detections
), counted AS (
  SELECT loc, item_name, count(*) AS n FROM deduped GROUP BY loc, item_name
)
SELECT loc AS geographical_location_oid, item_name, n AS item_count,
       CAST(rank() OVER (PARTITION BY loc ORDER BY n DESC) AS INTEGER) AS item_rank
FROM counted
