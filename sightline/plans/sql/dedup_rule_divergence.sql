-- Locations whose top-2 item set differs between exact-replay dedup and earliest-sighting dedup.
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
), inputs AS (
  SELECT 'a' AS rule, * FROM detections
  UNION ALL
  SELECT 'b' AS rule, * FROM firsts
), deduped AS (
  SELECT DISTINCT rule, coalesce(geographical_location_oid, 0) AS loc, coalesce(video_camera_oid, 0) AS cam,
         coalesce(detection_oid, 0) AS det, item_name, coalesce(timestamp_detected, 0) AS ts
  FROM inputs
), counted AS (
  SELECT rule, loc, item_name, count(*) AS n FROM deduped GROUP BY rule, loc, item_name
), ranked AS (
  SELECT rule, loc, item_name, rank() OVER (PARTITION BY rule, loc ORDER BY n DESC) AS rnk FROM counted
), sets AS (
  SELECT loc,
         list_sort(list(item_name) FILTER (WHERE rule = 'a'), 'ASC', 'NULLS FIRST') AS a_items,
         list_sort(list(item_name) FILTER (WHERE rule = 'b'), 'ASC', 'NULLS FIRST') AS b_items
  FROM ranked WHERE rnk <= 2 GROUP BY loc
)
SELECT loc AS geographical_location, coalesce(a_items, []) AS exact_items, coalesce(b_items, []) AS object_items
FROM sets
WHERE coalesce(a_items, []) IS DISTINCT FROM coalesce(b_items, [])
