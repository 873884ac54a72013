-- Camera sightings, and whether a sensor saw the same type of object there within 10 seconds.
WITH d AS (
  SELECT DISTINCT *, replace(regexp_extract(upper(item_name),
    '(?:^|[^A-Z])(LUGGAGE|BACKPACK|TRASHBIN|THRASHBIN|TROLLEY|BICYCLE)(?:[^A-Z]|$)', 1), 'THRASHBIN', 'TRASHBIN') AS kind
  FROM detections WHERE geographical_location_oid IS NOT NULL AND timestamp_detected <> 0
), s AS (
  SELECT DISTINCT site_oid, observed_at_ms AS t, replace(regexp_extract(upper(object_label),
    '(?:^|[^A-Z])(LUGGAGE|BACKPACK|TRASHBIN|THRASHBIN|TROLLEY|BICYCLE)(?:[^A-Z]|$)', 1), 'THRASHBIN', 'TRASHBIN') AS kind
  FROM sensor_events WHERE site_oid IS NOT NULL AND observed_at_ms <> 0
)
SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected,
       EXISTS (SELECT 1 FROM s WHERE s.site_oid = d.geographical_location_oid AND s.kind = d.kind
               AND s.t BETWEEN d.timestamp_detected - 10000 AND d.timestamp_detected + 10000) AS confirmed
FROM d WHERE kind <> ''
