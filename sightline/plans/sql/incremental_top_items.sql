-- Changes of each location's top 2 labels from one day to the next, all rows up to the day counted.
WITH d AS (
  SELECT DISTINCT coalesce(geographical_location_oid, 0) AS loc, coalesce(video_camera_oid, 0) AS cam,
         coalesce(detection_oid, 0) AS id, item_name AS item, coalesce(timestamp_detected, 0) AS t FROM detections
), c AS (
  SELECT CAST(epoch_ms(t) AS DATE) AS day, loc, item, count(*) AS n FROM d GROUP BY ALL
), days AS (SELECT DISTINCT day FROM c), labels AS (SELECT DISTINCT loc, item FROM c),
totals AS (
  SELECT day, loc, item, sum(coalesce(n, 0)) OVER (PARTITION BY loc, item ORDER BY day) AS total
  FROM (SELECT days.day, labels.loc, labels.item, c.n FROM days CROSS JOIN labels
        LEFT JOIN c ON c.day = days.day AND c.loc = labels.loc AND c.item IS NOT DISTINCT FROM labels.item)
), ranked AS (
  SELECT day, loc, item, CASE WHEN total > 0 AND place <= 2 THEN CAST(place AS VARCHAR) END AS r
  FROM (SELECT *, rank() OVER (PARTITION BY day, loc ORDER BY total DESC) AS place FROM totals)
), moved AS (SELECT *, lag(r) OVER (PARTITION BY loc, item ORDER BY day) AS previous FROM ranked)
SELECT day, loc AS geographical_location, item AS item_name, r AS item_rank, previous AS previous_rank
FROM moved WHERE r IS DISTINCT FROM previous
