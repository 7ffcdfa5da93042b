WITH stem_fields AS (
  SELECT line_no, line, p[1] AS word, p[2] AS stem,
         (p[1] = '' OR p[2] IS NULL OR p[2] = '') AS missing
  FROM (SELECT line_no, line, string_split(c, ' ') AS p
        FROM (SELECT line_no, line,
                     CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS c
              FROM stem_lines)
        WHERE length(c) > 0)
), stem_status AS (
  SELECT *, min(CASE WHEN NOT missing THEN stem END) OVER (PARTITION BY word) AS lo,
            max(CASE WHEN NOT missing THEN stem END) OVER (PARTITION BY word) AS hi
  FROM stem_fields
), stems AS (
  SELECT DISTINCT word, stem FROM stem_status WHERE NOT missing AND lo = hi
), vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id
  FROM (SELECT DISTINCT stem AS term FROM stems)
)
SELECT term, term_id FROM vocab
