-- Detections that carry an object id.
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM detections WHERE detection_oid IS NOT NULL
