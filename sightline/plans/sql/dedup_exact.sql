-- One copy of each distinct detection row.
SELECT DISTINCT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
FROM detections
