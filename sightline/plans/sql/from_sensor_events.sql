-- The sensor feed under the detection column names.
SELECT site_oid AS geographical_location_oid, sensor_oid AS video_camera_oid, track_oid AS detection_oid,
       object_label AS item_name, observed_at_ms AS timestamp_detected
FROM sensor_events
