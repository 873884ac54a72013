-- Every detection with the leading A-Z word of its upper-cased label.
SELECT *, nullif(regexp_extract(upper(item_name), '[A-Z]+', 0), '') AS item_normalized FROM detections
