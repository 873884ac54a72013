-- The landed feed: every stored detection row exactly once.
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM detections
