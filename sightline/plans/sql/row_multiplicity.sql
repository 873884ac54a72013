-- Stored copies of each distinct detection row.
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected,
       count(*) AS copies
FROM detections GROUP BY ALL
