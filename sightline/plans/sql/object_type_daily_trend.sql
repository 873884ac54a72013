-- Tracked objects per day and object type, each counted once on the day of its earliest sighting.
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY detection_oid
      ORDER BY timestamp_detected ASC NULLS LAST, video_camera_oid ASC NULLS LAST,
               geographical_location_oid ASC NULLS LAST, item_name ASC NULLS LAST) AS rn
    FROM detections WHERE detection_oid IS NOT NULL AND timestamp_detected IS NOT NULL
  ) WHERE rn = 1
), typed AS (
  SELECT CAST(epoch_ms(timestamp_detected) AS DATE) AS day,
         list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'),
           lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS word
  FROM firsts
)
SELECT day, CASE word WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE word END AS object_type, count(*) AS objects
FROM typed GROUP BY 1, 2
