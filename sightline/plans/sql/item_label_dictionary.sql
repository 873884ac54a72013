-- Every distinct label with its leading word, type, colour, size, stored rows and length.
WITH labels AS (SELECT item_name, count(*) AS sightings FROM detections WHERE item_name IS NOT NULL GROUP BY item_name),
w AS (SELECT *, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('LUGGAGE', 'BACKPACK', 'TRASHBIN', 'TROLLEY', 'BICYCLE', 'THRASHBIN'))[1] AS word FROM labels)
SELECT item_name, nullif(regexp_extract(upper(item_name), '[A-Z]+', 0), '') AS item_normalized,
       CASE word WHEN 'THRASHBIN' THEN 'TRASHBIN' ELSE word END AS object_type,
       list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('RED', 'GREEN', 'BLUE', 'BLACK', 'GREY', 'GRAY', 'WHITE', 'YELLOW', 'SILVER', 'ORANGE', 'BROWN'))[1] AS colour,
       TRY_CAST(nullif(regexp_extract(upper(item_name), '([0-9]+) ?MM', 1), '') AS INTEGER) AS size_mm,
       sightings, CAST(length(item_name) AS INTEGER) AS label_length
FROM w
