-- Top 2 standard object types per location, labels counted by their mapped type.
WITH deduped AS (
  SELECT DISTINCT coalesce(geographical_location_oid, 0) AS loc, coalesce(video_camera_oid, 0) AS cam,
         coalesce(detection_oid, 0) AS det, item_name, coalesce(timestamp_detected, 0) AS ts
  FROM detections
), words AS (
  SELECT loc, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'),
           lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS w
  FROM deduped
), counted AS (
  SELECT loc, CASE w WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE w END AS t, count(*) AS n
  FROM words WHERE w IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT loc, t, n, rank() OVER (PARTITION BY loc ORDER BY n DESC) AS rnk FROM counted
)
SELECT loc AS geographical_location, CAST(rnk AS VARCHAR) AS item_rank, t AS item_name, n AS item_count
FROM ranked WHERE rnk <= 2
