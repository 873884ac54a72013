-- The earliest sighting of each detection id; rows without an id pass through.
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY detection_oid
    ORDER BY timestamp_detected ASC NULLS LAST, video_camera_oid ASC NULLS LAST,
             geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST) AS rn
  FROM detections WHERE detection_oid IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM detections WHERE detection_oid IS NULL
