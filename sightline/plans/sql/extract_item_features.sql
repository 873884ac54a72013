-- Every detection with the colour word and the size in millimetres found in its label.
SELECT *, list_filter(regexp_extract_all(upper(item_name), '[A-Z]+'), lambda x: x IN ('RED', 'GREEN', 'BLUE', 'BLACK', 'GREY', 'GRAY', 'WHITE', 'YELLOW', 'SILVER', 'ORANGE', 'BROWN'))[1] AS colour,
       TRY_CAST(nullif(regexp_extract(upper(item_name), '([0-9]+) ?MM', 1), '') AS INTEGER) AS size_mm
FROM detections
