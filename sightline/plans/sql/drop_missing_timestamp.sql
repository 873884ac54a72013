-- Detections that carry a time.
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM detections WHERE timestamp_detected IS NOT NULL
