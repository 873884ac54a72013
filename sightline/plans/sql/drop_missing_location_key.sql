-- Location rows that have an id.
SELECT geographical_location_oid, geographical_location FROM geo_locations WHERE geographical_location_oid IS NOT NULL
