-- Location rows with the placeholder where an id has no name.
SELECT geographical_location_oid,
       CASE WHEN geographical_location IS NULL AND geographical_location_oid IS NOT NULL
            THEN 'get location unique ID is ' || CAST(geographical_location_oid AS VARCHAR)
            ELSE geographical_location END AS geographical_location
FROM geo_locations
