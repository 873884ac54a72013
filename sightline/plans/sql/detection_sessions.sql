-- Sessions per detection id: a new session starts at each gap of 300000 ms or more.
-- Session numbers are assigned to distinct times first, so rows sharing a time share a session.
WITH d AS (
  SELECT DISTINCT * FROM detections WHERE detection_oid IS NOT NULL AND timestamp_detected IS NOT NULL
), times AS (
  SELECT DISTINCT detection_oid, timestamp_detected FROM d
), g AS (
  SELECT *, CASE WHEN timestamp_detected - lag(timestamp_detected) OVER w < 300000 THEN 0 ELSE 1 END AS new_session
  FROM times WINDOW w AS (PARTITION BY detection_oid ORDER BY timestamp_detected)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY detection_oid ORDER BY timestamp_detected
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT d.detection_oid, min(d.timestamp_detected) AS session_start, max(d.timestamp_detected) AS session_end,
       count(*) AS sightings, count(DISTINCT d.video_camera_oid) AS cameras,
       count(DISTINCT d.geographical_location_oid) AS locations
FROM d JOIN s USING (detection_oid, timestamp_detected) GROUP BY d.detection_oid, s.sid
