-- Each camera's most reported location (ties to the smallest id) and how its rows split.
WITH per AS (
  SELECT video_camera_oid AS cam, geographical_location_oid AS loc, count(*) AS n
  FROM detections WHERE video_camera_oid IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT cam, loc, n, row_number() OVER (PARTITION BY cam ORDER BY n DESC, loc ASC) AS rn
  FROM per WHERE loc IS NOT NULL
)
SELECT r.cam AS video_camera_oid, r.loc AS home_location_oid, r.n AS home_rows,
       (SELECT sum(n) FROM per p WHERE p.cam = r.cam AND p.loc IS NOT NULL) AS located_rows,
       coalesce((SELECT sum(n) FROM per p WHERE p.cam = r.cam AND p.loc IS NULL), 0) AS missing_rows
FROM ranked r WHERE rn = 1
