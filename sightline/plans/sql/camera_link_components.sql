-- Connected groups of cameras that share a tracked object, by transitive closure.
WITH RECURSIVE pairs AS (
  SELECT DISTINCT detection_oid AS g, video_camera_oid AS node FROM detections
  WHERE detection_oid IS NOT NULL AND video_camera_oid IS NOT NULL
), roots AS (
  SELECT g, min(node) AS root FROM pairs GROUP BY g
), edges AS (
  SELECT p.node AS src, r.root AS dst FROM pairs p JOIN roots r USING (g)
  UNION SELECT r.root, p.node FROM pairs p JOIN roots r USING (g)
), reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src
)
SELECT src AS video_camera_oid, min(dst) AS component_id, count(DISTINCT dst) AS component_size
FROM reach GROUP BY src
