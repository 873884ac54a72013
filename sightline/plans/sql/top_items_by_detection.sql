-- Ranking after keeping one sighting per tracked object (the earliest), then exact-replay removal.
WITH firsts AS (
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY detection_oid
      ORDER BY timestamp_detected ASC NULLS LAST, video_camera_oid ASC NULLS LAST,
               geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST) AS rn
    FROM detections WHERE detection_oid IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
  FROM detections WHERE detection_oid IS NULL
), deduped AS (
  SELECT DISTINCT coalesce(geographical_location_oid, 0) AS loc, coalesce(video_camera_oid, 0) AS cam,
         coalesce(detection_oid, 0) AS det, item_name, coalesce(timestamp_detected, 0) AS ts
  FROM firsts
), counted AS (
  SELECT loc, item_name, count(*) AS n FROM deduped GROUP BY loc, item_name
), ranked AS (
  SELECT loc, item_name, rank() OVER (PARTITION BY loc ORDER BY n DESC) AS rnk FROM counted
)
SELECT loc AS geographical_location, CAST(rnk AS VARCHAR) AS item_rank, item_name
FROM ranked WHERE rnk <= 2
