-- Location rows whose name has more than 500 code points.
SELECT geographical_location_oid, geographical_location, CAST(length(geographical_location) AS INTEGER) AS name_length
FROM geo_locations WHERE length(geographical_location) > 500
