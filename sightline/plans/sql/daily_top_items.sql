-- The most detected label or labels per location and UTC day, after zero fill and replay removal.
WITH d AS (
  SELECT DISTINCT coalesce(geographical_location_oid, 0) AS loc, coalesce(video_camera_oid, 0) AS cam,
         coalesce(detection_oid, 0) AS det, item_name, coalesce(timestamp_detected, 0) AS ts
  FROM detections
), c AS (
  SELECT loc, CAST(epoch_ms(ts) AS DATE) AS day, item_name, count(*) AS n FROM d GROUP BY 1, 2, 3
)
SELECT loc AS geographical_location, day, item_name, n AS item_count
FROM c QUALIFY n = max(n) OVER (PARTITION BY loc, day)
