-- Sessions per (location, detection id) and their dwell, summarised per location.
-- Session numbers are assigned to distinct times first, so rows sharing a time share a session.
WITH d AS (
  SELECT DISTINCT geographical_location_oid, detection_oid, timestamp_detected FROM detections
  WHERE detection_oid IS NOT NULL AND geographical_location_oid IS NOT NULL AND timestamp_detected IS NOT NULL
), g AS (
  SELECT *, CASE WHEN timestamp_detected - lag(timestamp_detected) OVER w < 300000 THEN 0 ELSE 1 END AS new_session
  FROM d WINDOW w AS (PARTITION BY geographical_location_oid, detection_oid ORDER BY timestamp_detected)
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY geographical_location_oid, detection_oid ORDER BY timestamp_detected
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
), sessions AS (
  SELECT geographical_location_oid, max(timestamp_detected) - min(timestamp_detected) AS dwell
  FROM s GROUP BY geographical_location_oid, detection_oid, sid
)
SELECT geographical_location_oid, count(*) AS sessions, avg(dwell) AS avg_dwell_ms, max(dwell) AS max_dwell_ms
FROM sessions GROUP BY geographical_location_oid
