-- Location ids used by detections but absent from the reference table.
SELECT geographical_location_oid, count(*) AS sightings, count(DISTINCT video_camera_oid) AS cameras
FROM detections
WHERE geographical_location_oid IS NOT NULL
  AND geographical_location_oid NOT IN (SELECT geographical_location_oid FROM geo_locations WHERE geographical_location_oid IS NOT NULL)
GROUP BY geographical_location_oid
