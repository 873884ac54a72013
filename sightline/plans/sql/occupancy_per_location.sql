-- Distinct objects in view per location and 15-minute window, and the most at one millisecond.
-- The most are in view at the start of the window or of a session, so only those moments are tried.
WITH times AS (
  SELECT DISTINCT geographical_location_oid AS loc, detection_oid AS det, timestamp_detected AS ts
  FROM detections
  WHERE geographical_location_oid IS NOT NULL AND detection_oid IS NOT NULL AND timestamp_detected IS NOT NULL
), g AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY loc, det ORDER BY ts) < 300000 THEN 0 ELSE 1 END AS new_session
  FROM times
), s AS (
  SELECT *, sum(new_session) OVER (PARTITION BY loc, det ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM g
), visits AS (
  SELECT loc, det, min(ts) AS a, max(ts) AS b FROM s GROUP BY loc, det, sid
), v AS (
  SELECT *, unnest(range(a - ((a % 900000) + 900000) % 900000, b + 1, 900000)) AS w FROM visits
), moments AS (
  SELECT DISTINCT loc, w, greatest(a, w) AS t FROM v
), in_view AS (
  SELECT m.loc, m.w, m.t, count(DISTINCT v.det) AS n
  FROM moments m JOIN v ON v.loc = m.loc AND v.w = m.w AND m.t BETWEEN v.a AND v.b
  GROUP BY m.loc, m.w, m.t
), peaks AS (
  SELECT loc, w, max(n) AS peak FROM in_view GROUP BY loc, w
), totals AS (
  SELECT loc, w, count(DISTINCT det) AS objects FROM v GROUP BY loc, w
)
SELECT loc AS geographical_location_oid, w AS window_start_ms, objects, peak AS peak_objects
FROM totals JOIN peaks USING (loc, w)
