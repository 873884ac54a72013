-- Camera-days more than three population deviations from the camera's mean daily rows.
-- The test |x - mean| > 3 sd is decided exactly as (n x - S)^2 > 9 (n Q - S^2) on integers.
WITH d AS (
  SELECT DISTINCT * FROM detections WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL
), per AS (
  SELECT video_camera_oid, CAST(epoch_ms(timestamp_detected) AS DATE) AS day, count(*) AS sightings FROM d GROUP BY 1, 2
), stats AS (
  SELECT *, avg(sightings) OVER (PARTITION BY video_camera_oid) AS mean_sightings,
         stddev_pop(sightings) OVER (PARTITION BY video_camera_oid) AS std_sightings,
         CAST(count(*) OVER (PARTITION BY video_camera_oid) AS HUGEINT) AS n,
         CAST(sum(sightings) OVER (PARTITION BY video_camera_oid) AS HUGEINT) AS s,
         CAST(sum(sightings * sightings) OVER (PARTITION BY video_camera_oid) AS HUGEINT) AS q
  FROM per
)
SELECT video_camera_oid, day, sightings, mean_sightings, std_sightings,
       (sightings - mean_sightings) / std_sightings AS z
FROM stats
WHERE n * q - s * s > 0 AND (n * sightings - s) * (n * sightings - s) > 9 * (n * q - s * s)
