-- Replay-free sightings and distinct objects per camera and UTC day.
WITH d AS (SELECT DISTINCT * FROM detections WHERE timestamp_detected IS NOT NULL)
SELECT video_camera_oid, CAST(epoch_ms(timestamp_detected) AS DATE) AS day, count(*) AS sightings,
       count(DISTINCT detection_oid) AS objects
FROM d GROUP BY 1, 2
