-- Top 2 item labels per camera after zero fill and exact-replay removal, with counts.
WITH deduped AS (
  SELECT DISTINCT coalesce(geographical_location_oid, 0) AS loc, coalesce(video_camera_oid, 0) AS cam,
         coalesce(detection_oid, 0) AS det, item_name, coalesce(timestamp_detected, 0) AS ts
  FROM detections
), counted AS (
  SELECT cam, item_name, count(*) AS n FROM deduped GROUP BY cam, item_name
), ranked AS (
  SELECT cam, item_name, n, rank() OVER (PARTITION BY cam ORDER BY n DESC) AS rnk FROM counted
)
SELECT cam AS video_camera_oid, CAST(rnk AS VARCHAR) AS item_rank, item_name, n AS item_count
FROM ranked WHERE rnk <= 2
