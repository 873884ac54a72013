-- Location ids listed more than once, with their rows and distinct non-null names.
SELECT geographical_location_oid, count(*) AS row_count, count(DISTINCT geographical_location) AS distinct_names
FROM geo_locations WHERE geographical_location_oid IS NOT NULL
GROUP BY geographical_location_oid HAVING count(*) > 1
