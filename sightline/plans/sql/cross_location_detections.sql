-- Objects seen at two or more locations: locations, rows and the location of the earliest row.
WITH d AS (
  SELECT * FROM detections WHERE detection_oid IS NOT NULL AND geographical_location_oid IS NOT NULL
), f AS (
  SELECT detection_oid, geographical_location_oid AS first_location FROM (
    SELECT *, row_number() OVER (PARTITION BY detection_oid
                                 ORDER BY timestamp_detected ASC NULLS LAST, geographical_location_oid) AS rn
    FROM d) WHERE rn = 1
)
SELECT d.detection_oid, list_sort(list(DISTINCT d.geographical_location_oid)) AS locations, count(*) AS sightings,
       f.first_location
FROM d JOIN f USING (detection_oid)
GROUP BY d.detection_oid, f.first_location HAVING count(DISTINCT d.geographical_location_oid) >= 2
