-- Days on which a camera's daily home location (most rows that day, ties to the smallest id)
-- differs from its home on the previous active day.
WITH per_day AS (
  SELECT video_camera_oid AS cam, CAST(epoch_ms(timestamp_detected) AS DATE) AS day,
         geographical_location_oid AS loc, count(*) AS n
  FROM detections
  WHERE video_camera_oid IS NOT NULL AND geographical_location_oid IS NOT NULL AND timestamp_detected IS NOT NULL
  GROUP BY 1, 2, 3
), homes AS (
  SELECT cam, day, loc, n FROM (
    SELECT *, row_number() OVER (PARTITION BY cam, day ORDER BY n DESC, loc ASC) AS rn FROM per_day
  ) WHERE rn = 1
), steps AS (
  SELECT cam, day, lag(day) OVER (PARTITION BY cam ORDER BY day) AS previous_day,
         lag(loc) OVER (PARTITION BY cam ORDER BY day) AS from_location, loc AS to_location, n AS day_rows
  FROM homes
)
SELECT cam AS video_camera_oid, day AS move_day, previous_day, from_location, to_location, day_rows
FROM steps WHERE from_location IS NOT NULL AND from_location <> to_location
