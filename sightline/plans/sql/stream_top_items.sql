-- The live ranking after the whole table arrived: top 2 labels per location, ties kept.
WITH deduped AS (
  SELECT DISTINCT coalesce(geographical_location_oid, 0) AS loc, coalesce(video_camera_oid, 0) AS cam,
         coalesce(detection_oid, 0) AS det, item_name, coalesce(timestamp_detected, 0) AS ts
  FROM detections
), counted AS (
  SELECT loc, item_name, count(*) AS n FROM deduped GROUP BY loc, item_name
), ranked AS (
  SELECT loc, item_name, rank() OVER (PARTITION BY loc ORDER BY n DESC) AS rnk FROM counted
)
SELECT loc AS geographical_location, CAST(rnk AS VARCHAR) AS item_rank, item_name
FROM ranked WHERE rnk <= 2
