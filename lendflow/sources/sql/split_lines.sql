-- The record lines of a table named lines, with their fields f; f is null if quoting is broken.
SELECT *,
       CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END AS f
FROM lines
WHERE line_no > 1 AND NOT regexp_full_match(line_text, '\s*')
