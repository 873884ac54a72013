-- Detection ids with two or more five-minute sessions, their span and longest gap.
WITH d AS (
  SELECT DISTINCT * FROM detections WHERE detection_oid IS NOT NULL AND timestamp_detected IS NOT NULL
), g AS (
  SELECT *, timestamp_detected - lag(timestamp_detected) OVER w AS gap
  FROM d WINDOW w AS (PARTITION BY detection_oid ORDER BY timestamp_detected)
)
SELECT detection_oid, 1 + count(*) FILTER (WHERE gap >= 300000) AS sessions,
       min(timestamp_detected) AS first_seen, max(timestamp_detected) AS last_seen, max(gap) AS longest_gap_ms
FROM g GROUP BY detection_oid HAVING count(*) FILTER (WHERE gap >= 300000) >= 1
