-- Top 10 cleaned items per location: replays and corrupt rows dropped, locations repaired from
-- cameras, labels reduced to object types, one sighting per object.
WITH d AS (
  SELECT DISTINCT * FROM detections WHERE detection_oid IS NOT NULL AND timestamp_detected IS NOT NULL
), per AS (
  SELECT video_camera_oid AS cam, geographical_location_oid AS loc, count(*) AS n
  FROM d WHERE video_camera_oid IS NOT NULL AND geographical_location_oid IS NOT NULL GROUP BY 1, 2
), home AS (
  SELECT cam, loc FROM (
    SELECT cam, loc, row_number() OVER (PARTITION BY cam ORDER BY n DESC, loc ASC) AS rn FROM per) WHERE rn = 1
), repaired AS (
  SELECT coalesce(d.geographical_location_oid, home.loc) AS loc, d.video_camera_oid AS cam, d.detection_oid AS det,
         regexp_extract_all(upper(d.item_name), '[A-Z]+') AS runs, d.timestamp_detected AS ts
  FROM d LEFT JOIN home ON d.video_camera_oid = home.cam
), labelled AS (
  SELECT loc, cam, det, ts,
         coalesce(list_filter(runs, lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1],
                  runs[1]) AS word
  FROM repaired
), items AS (
  SELECT loc, cam, det, ts, CASE word WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE word END AS item FROM labelled
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY det ORDER BY ts ASC NULLS LAST, cam ASC NULLS LAST,
                                 loc ASC NULLS LAST, item ASC NULLS LAST) AS rn
    FROM items) WHERE rn = 1
), counted AS (
  SELECT loc, item, count(*) AS n FROM firsts GROUP BY loc, item
), ranked AS (
  SELECT loc, item, rank() OVER (PARTITION BY loc ORDER BY n DESC) AS rnk FROM counted
)
SELECT loc AS geographical_location, CAST(rnk AS VARCHAR) AS item_rank, item AS item_name
FROM ranked WHERE rnk <= 10
