-- Per site and sensor kind: replay-free observations, distinct tracks, mean confidence.
WITH d AS (SELECT DISTINCT * FROM sensor_events)
SELECT site_oid, sensor_kind, count(*) AS observations, count(DISTINCT track_oid) AS tracks,
       avg(confidence) AS avg_confidence
FROM d GROUP BY site_oid, sensor_kind
