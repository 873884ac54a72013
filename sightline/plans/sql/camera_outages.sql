-- Longest runs of silent days per known camera, from 2026-03-02 to 2026-03-29.
WITH cams AS (SELECT DISTINCT video_camera_oid FROM detections WHERE video_camera_oid IS NOT NULL),
grid AS (SELECT video_camera_oid, CAST(d AS DATE) AS d
         FROM cams, generate_series(DATE '2026-03-02', DATE '2026-03-29', INTERVAL 1 DAY) s(d)),
active AS (SELECT DISTINCT video_camera_oid, CAST(epoch_ms(timestamp_detected) AS DATE) AS d FROM detections),
silent AS (SELECT video_camera_oid, d,
                  d - CAST(row_number() OVER (PARTITION BY video_camera_oid ORDER BY d) AS INTEGER) AS run
           FROM grid ANTI JOIN active USING (video_camera_oid, d))
SELECT video_camera_oid, min(d) AS silent_from, max(d) AS silent_to, CAST(count(*) AS INTEGER) AS days
FROM silent GROUP BY video_camera_oid, run
