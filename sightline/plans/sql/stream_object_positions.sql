-- The latest sighting of each tracked object.
SELECT detection_oid, geographical_location_oid, video_camera_oid, timestamp_detected AS last_seen
FROM detections
WHERE detection_oid IS NOT NULL AND geographical_location_oid IS NOT NULL AND timestamp_detected IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY detection_oid ORDER BY timestamp_detected DESC, geographical_location_oid,
                           video_camera_oid NULLS LAST) = 1
