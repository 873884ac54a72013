-- Cleaned locations whose id no detection uses.
WITH clean AS (
  SELECT geographical_location_oid,
         coalesce(min(geographical_location),
                  'get location unique ID is ' || CAST(geographical_location_oid AS VARCHAR)) AS geographical_location
  FROM geo_locations WHERE geographical_location_oid IS NOT NULL GROUP BY geographical_location_oid
)
SELECT * FROM clean
WHERE geographical_location_oid NOT IN (SELECT geographical_location_oid FROM detections WHERE geographical_location_oid IS NOT NULL)
