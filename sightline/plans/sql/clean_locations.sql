-- One row per non-null location id: smallest non-null name, or the placeholder if all are null.
SELECT geographical_location_oid,
       coalesce(min(geographical_location),
                'get location unique ID is ' || CAST(geographical_location_oid AS VARCHAR)) AS geographical_location
FROM geo_locations WHERE geographical_location_oid IS NOT NULL GROUP BY geographical_location_oid
