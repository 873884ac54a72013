-- Stretches of three or more locations that at least three objects followed.
WITH p AS (
  SELECT DISTINCT detection_oid AS id, timestamp_detected AS t, geographical_location_oid AS loc FROM detections
  WHERE geographical_location_oid IS NOT NULL AND detection_oid <> 0 AND timestamp_detected <> 0
), o AS (
  SELECT *, lag(loc) OVER (PARTITION BY id ORDER BY t, loc) AS prev FROM p
), paths AS (
  SELECT id, list(loc ORDER BY t, loc) AS path FROM o WHERE prev IS NULL OR prev <> loc GROUP BY id
), starts AS (
  SELECT id, path, unnest(range(1, len(path) - 1)) AS i FROM paths WHERE len(path) >= 3
), routes AS (
  SELECT id, path, i, unnest(range(i + 2, len(path) + 1)) AS j FROM starts
)
SELECT path[i:j] AS route, count(DISTINCT id) AS objects FROM routes GROUP BY 1 HAVING count(DISTINCT id) >= 3
