-- Consecutive sightings of one object at different locations, per (from, to).
WITH d AS (
  SELECT DISTINCT * FROM detections
  WHERE detection_oid IS NOT NULL AND geographical_location_oid IS NOT NULL AND timestamp_detected IS NOT NULL
), o AS (
  SELECT detection_oid, geographical_location_oid AS loc,
         lag(geographical_location_oid) OVER (PARTITION BY detection_oid
           ORDER BY timestamp_detected, geographical_location_oid, video_camera_oid NULLS LAST) AS prev
  FROM d
)
SELECT prev AS from_location, loc AS to_location, count(*) AS transitions, count(DISTINCT detection_oid) AS objects
FROM o WHERE prev IS NOT NULL AND prev <> loc GROUP BY 1, 2
