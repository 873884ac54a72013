-- Per location: objects, objects seen by two or more cameras, most cameras of one object.
WITH per AS (
  SELECT geographical_location_oid, detection_oid, count(DISTINCT video_camera_oid) AS cams FROM detections
  WHERE detection_oid IS NOT NULL AND video_camera_oid IS NOT NULL AND geographical_location_oid IS NOT NULL
  GROUP BY 1, 2
)
SELECT geographical_location_oid, count(*) AS objects, count(*) FILTER (WHERE cams >= 2) AS multi_camera_objects,
       max(cams) AS max_cameras
FROM per GROUP BY 1
