-- Per camera and week: sightings, spellings, share without a known type, and the change of the mix of spellings.
WITH d AS (
  SELECT video_camera_oid AS cam, item_name,
         CAST(date_trunc('week', CAST(epoch_ms(timestamp_detected) AS DATE)) AS DATE) AS week_start,
         len(list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'),
           lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))) > 0 AS typed
  FROM (SELECT DISTINCT * FROM detections)
  WHERE video_camera_oid IS NOT NULL AND timestamp_detected IS NOT NULL AND timestamp_detected <> 0
), cells AS (
  SELECT cam, week_start, item_name, count(*) AS n, count(*) FILTER (WHERE typed) AS n_typed
  FROM d GROUP BY cam, week_start, item_name
), weeks AS (
  SELECT cam, week_start, sum(n) AS total, count(*) AS spellings, 1 - sum(n_typed) / sum(n) AS untyped_share,
         lag(week_start) OVER (PARTITION BY cam ORDER BY week_start) AS previous
  FROM cells GROUP BY cam, week_start
), shares AS (
  SELECT cam, week_start, item_name, n / total AS share FROM cells JOIN weeks USING (cam, week_start)
), changes AS (
  SELECT cam, week_start, item_name, sum(share) AS change FROM (
    SELECT cam, week_start, item_name, share FROM shares
    UNION ALL
    SELECT w.cam, w.week_start, s.item_name, -s.share
    FROM weeks w JOIN shares s ON s.cam = w.cam AND s.week_start = w.previous
  ) GROUP BY cam, week_start, item_name
), drift AS (
  SELECT cam, week_start, sum(abs(change)) / 2 AS drift FROM changes GROUP BY cam, week_start
)
SELECT cam AS video_camera_oid, week_start, CAST(total AS BIGINT) AS sightings, spellings, untyped_share,
       CASE WHEN previous IS NOT NULL THEN drift END AS drift
FROM weeks JOIN drift USING (cam, week_start)
