-- Cameras seen at two or more locations, with rows per location in ascending location order.
WITH per AS (
  SELECT video_camera_oid AS cam, geographical_location_oid AS loc, count(*) AS n
  FROM detections WHERE video_camera_oid IS NOT NULL AND geographical_location_oid IS NOT NULL GROUP BY 1, 2
)
SELECT cam AS video_camera_oid, list(loc ORDER BY loc) AS locations, list(n ORDER BY loc) AS rows_per_location
FROM per GROUP BY cam HAVING count(*) >= 2
