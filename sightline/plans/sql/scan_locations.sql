-- Every stored location row, values unchanged.
SELECT geographical_location_oid, geographical_location FROM geo_locations
