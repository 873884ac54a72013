-- Per location and hour seen by both feeds: rows of each (replays removed) and the
-- total-variation distance between their object-type shares.
WITH cams AS (
  SELECT DISTINCT * FROM detections WHERE timestamp_detected IS NOT NULL
), sens AS (
  SELECT DISTINCT site_oid AS loc, sensor_oid AS cam, track_oid AS det, object_label AS item, observed_at_ms AS ts
  FROM sensor_events WHERE observed_at_ms IS NOT NULL
), typed AS (
  SELECT 'c' AS feed, geographical_location_oid AS loc, timestamp_detected AS ts,
         list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'),
           lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS w
  FROM cams
  UNION ALL
  SELECT 's', loc, ts,
         list_filter(regexp_extract_all(upper(item), '[A-Z]+'),
           lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1]
  FROM sens
), counted AS (
  SELECT loc, ts - (ts % 3600000 + 3600000) % 3600000 AS hour_start_ms,
         CASE w WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE w END AS ty,
         count(*) FILTER (WHERE feed = 'c') AS c, count(*) FILTER (WHERE feed = 's') AS s
  FROM typed GROUP BY 1, 2, 3
), totals AS (
  SELECT *, sum(c) OVER (PARTITION BY loc, hour_start_ms) AS camera_rows,
         sum(s) OVER (PARTITION BY loc, hour_start_ms) AS sensor_rows
  FROM counted
)
SELECT loc AS geographical_location_oid, hour_start_ms, CAST(camera_rows AS BIGINT) AS camera_rows,
       CAST(sensor_rows AS BIGINT) AS sensor_rows,
       sum(abs(c / camera_rows - s / sensor_rows)) / 2 AS type_distance
FROM totals WHERE camera_rows > 0 AND sensor_rows > 0
GROUP BY loc, hour_start_ms, camera_rows, sensor_rows
