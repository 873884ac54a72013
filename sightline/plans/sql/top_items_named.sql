-- Top 2 item labels per location with each location's cleaned description.
WITH deduped AS (
  SELECT DISTINCT coalesce(geographical_location_oid, 0) AS loc, coalesce(video_camera_oid, 0) AS cam,
         coalesce(detection_oid, 0) AS det, item_name, coalesce(timestamp_detected, 0) AS ts
  FROM detections
), counted AS (
  SELECT loc, item_name, count(*) AS n FROM deduped GROUP BY loc, item_name
), ranked AS (
  SELECT loc, item_name, rank() OVER (PARTITION BY loc ORDER BY n DESC) AS rnk FROM counted
), names AS (
  SELECT geographical_location_oid AS loc,
         coalesce(min(geographical_location),
                  'get location unique ID is ' || CAST(geographical_location_oid AS VARCHAR)) AS name
  FROM geo_locations WHERE geographical_location_oid IS NOT NULL GROUP BY geographical_location_oid
)
SELECT r.loc AS geographical_location, CAST(r.rnk AS VARCHAR) AS item_rank, r.item_name,
       names.name AS location_name
FROM ranked r LEFT JOIN names ON r.loc = names.loc
WHERE r.rnk <= 2
