-- Distinct objects and stored rows per location and UTC day.
SELECT geographical_location_oid, CAST(epoch_ms(timestamp_detected) AS DATE) AS day,
       count(DISTINCT detection_oid) AS objects, count(*) AS sightings
FROM detections WHERE detection_oid IS NOT NULL AND timestamp_detected IS NOT NULL GROUP BY 1, 2
