-- The feed with exact replays removed, rows without a time dropped (whole table in one arrival).
SELECT DISTINCT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM detections WHERE timestamp_detected IS NOT NULL
