-- Missing values per detection column, with the table's row count.
SELECT 'geographical_location_oid' AS column_name, count(*) - count(geographical_location_oid) AS null_count, count(*) AS row_count FROM detections
UNION ALL SELECT 'video_camera_oid', count(*) - count(video_camera_oid), count(*) FROM detections
UNION ALL SELECT 'detection_oid', count(*) - count(detection_oid), count(*) FROM detections
UNION ALL SELECT 'item_name', count(*) - count(item_name), count(*) FROM detections
UNION ALL SELECT 'timestamp_detected', count(*) - count(timestamp_detected), count(*) FROM detections
