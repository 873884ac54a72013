-- Detections whose label has more than 5000 code points.
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected,
       CAST(length(item_name) AS INTEGER) AS item_length
FROM detections WHERE length(item_name) > 5000
