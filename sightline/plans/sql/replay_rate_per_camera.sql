-- Stored, distinct and replayed rows per camera.
WITH copies AS (
  SELECT video_camera_oid, count(*) AS c FROM detections
  GROUP BY geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
)
SELECT video_camera_oid, sum(c) AS stored_rows, count(*) AS distinct_rows, sum(c) - count(*) AS replayed_rows
FROM copies GROUP BY video_camera_oid
