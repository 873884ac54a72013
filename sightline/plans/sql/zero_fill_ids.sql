-- Missing ids and times read as 0; labels unchanged.
SELECT coalesce(geographical_location_oid, 0) AS geographical_location_oid,
       coalesce(video_camera_oid, 0) AS video_camera_oid, coalesce(detection_oid, 0) AS detection_oid,
       item_name, coalesce(timestamp_detected, 0) AS timestamp_detected
FROM detections
