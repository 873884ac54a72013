-- Top 2 labels per location over camera detections and mapped sensor observations together.
WITH both_feeds AS (
  SELECT geographical_location_oid AS loc, video_camera_oid AS cam, detection_oid AS det,
         item_name, timestamp_detected AS ts
  FROM detections
  UNION ALL
  SELECT site_oid, sensor_oid, track_oid, object_label, observed_at_ms FROM sensor_events
), deduped AS (
  SELECT DISTINCT coalesce(loc, 0) AS loc, coalesce(cam, 0) AS cam, coalesce(det, 0) AS det,
         item_name, coalesce(ts, 0) AS ts
  FROM both_feeds
), counted AS (
  SELECT loc, item_name, count(*) AS n FROM deduped GROUP BY loc, item_name
), ranked AS (
  SELECT loc, item_name, rank() OVER (PARTITION BY loc ORDER BY n DESC) AS rnk FROM counted
)
SELECT loc AS geographical_location, CAST(rnk AS VARCHAR) AS item_rank, item_name
FROM ranked WHERE rnk <= 2
