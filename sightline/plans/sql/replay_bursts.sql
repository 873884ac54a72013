-- Camera-hours whose replayed copies exceed the camera's overall replay rate by more than
-- three binomial deviations (at least two replays), decided exactly on integers.
WITH copies AS (
  SELECT video_camera_oid, timestamp_detected, count(*) AS c FROM detections
  WHERE timestamp_detected IS NOT NULL
  GROUP BY geographical_location_oid, video_camera_oid, detection_oid, item_name, timestamp_detected
), hourly AS (
  SELECT video_camera_oid, timestamp_detected - (timestamp_detected % 3600000 + 3600000) % 3600000 AS hour_start_ms,
         sum(c) AS stored_rows, count(*) AS distinct_rows, sum(c) - count(*) AS replayed_rows
  FROM copies GROUP BY 1, 2
), stats AS (
  SELECT *, CAST(sum(stored_rows) OVER (PARTITION BY video_camera_oid) AS HUGEINT) AS s_all,
         CAST(sum(replayed_rows) OVER (PARTITION BY video_camera_oid) AS HUGEINT) AS r_all
  FROM hourly
)
SELECT video_camera_oid, hour_start_ms, stored_rows, distinct_rows, replayed_rows,
       CAST(r_all AS DOUBLE) / CAST(s_all AS DOUBLE) AS camera_replay_rate
FROM stats
WHERE replayed_rows >= 2
  AND replayed_rows * s_all - stored_rows * r_all > 0
  AND (replayed_rows * s_all - stored_rows * r_all) * (replayed_rows * s_all - stored_rows * r_all)
      > 9 * stored_rows * r_all * (s_all - r_all)
