-- Quarantined rows of the feed with the rules they break (whole table in one arrival).
WITH checked AS (
  SELECT *, list_filter([
           CASE WHEN detection_oid IS NULL THEN 'missing_detection_id' END,
           CASE WHEN timestamp_detected IS NULL THEN 'missing_timestamp' END,
           CASE WHEN length(item_name) > 5000 THEN 'item_too_long' END], lambda r: r IS NOT NULL) AS reasons
  FROM detections
)
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected, reasons
FROM checked WHERE len(reasons) > 0
