-- Detections whose missing location is taken from the camera's most reported location.
WITH per AS (
  SELECT video_camera_oid AS cam, geographical_location_oid AS loc, count(*) AS n
  FROM detections WHERE video_camera_oid IS NOT NULL AND geographical_location_oid IS NOT NULL GROUP BY 1, 2
), home AS (
  SELECT cam, loc FROM (
    SELECT cam, loc, row_number() OVER (PARTITION BY cam ORDER BY n DESC, loc ASC) AS rn FROM per
  ) WHERE rn = 1
)
SELECT CASE WHEN d.geographical_location_oid IS NULL AND d.video_camera_oid IS NOT NULL
            THEN home.loc ELSE d.geographical_location_oid END AS geographical_location_oid,
       d.video_camera_oid, d.detection_oid, d.item_name, d.timestamp_detected
FROM detections d LEFT JOIN home ON d.video_camera_oid = home.cam
