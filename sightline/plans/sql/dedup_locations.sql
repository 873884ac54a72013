-- One row per non-null location id with its smallest non-null name.
SELECT geographical_location_oid, min(geographical_location) AS geographical_location
FROM geo_locations WHERE geographical_location_oid IS NOT NULL GROUP BY geographical_location_oid
