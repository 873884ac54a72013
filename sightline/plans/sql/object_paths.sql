-- Each object's locations in time order with consecutive repeats collapsed.
WITH d AS (
  SELECT DISTINCT detection_oid, timestamp_detected AS ts, geographical_location_oid AS loc FROM detections
  WHERE detection_oid IS NOT NULL AND geographical_location_oid IS NOT NULL AND timestamp_detected IS NOT NULL
), o AS (
  SELECT *, lag(loc) OVER (PARTITION BY detection_oid ORDER BY ts, loc) AS prev FROM d
)
SELECT detection_oid, list(loc ORDER BY ts, loc) FILTER (WHERE prev IS NULL OR prev <> loc) AS path,
       CAST(count(*) FILTER (WHERE prev IS NULL OR prev <> loc) - 1 AS INTEGER) AS hops,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM o GROUP BY detection_oid
