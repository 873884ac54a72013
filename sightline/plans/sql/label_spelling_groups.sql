-- Words of five or more letters, one letter away from a word at least ten times as common.
WITH w AS (
  SELECT word, count(*) AS n FROM (
    SELECT unnest(list_distinct(regexp_extract_all(upper(item_name), '[A-Z]{5,}'))) AS word FROM detections
  ) GROUP BY word
), near AS (
  SELECT a.word, a.n, b.word AS likely, b.n AS likely_n,
         row_number() OVER (PARTITION BY a.word ORDER BY b.n DESC, b.word) AS k
  FROM w a JOIN w b ON b.n >= 10 * a.n AND abs(length(a.word) - length(b.word)) <= 1
  WHERE levenshtein(a.word, b.word) = 1
)
SELECT word, n AS sightings, likely AS likely_word, likely_n AS likely_sightings FROM near WHERE k = 1
