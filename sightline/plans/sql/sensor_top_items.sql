-- Top 2 labels per site of the sensor feed mapped onto the detection schema.
WITH deduped AS (
  SELECT DISTINCT coalesce(site_oid, 0) AS loc, coalesce(sensor_oid, 0) AS cam,
         coalesce(track_oid, 0) AS det, object_label AS item_name, coalesce(observed_at_ms, 0) AS ts
  FROM sensor_events
), counted AS (
  SELECT loc, item_name, count(*) AS n FROM deduped GROUP BY loc, item_name
), ranked AS (
  SELECT loc, item_name, rank() OVER (PARTITION BY loc ORDER BY n DESC) AS rnk FROM counted
)
SELECT loc AS geographical_location, CAST(rnk AS VARCHAR) AS item_rank, item_name
FROM ranked WHERE rnk <= 2
