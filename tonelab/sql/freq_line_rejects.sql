WITH freq_fields AS (
  SELECT line_no, line, p[1] AS term, p[2] AS count_text,
         (p[1] = '' OR p[2] IS NULL OR p[2] = '') AS missing
  FROM (SELECT line_no, line, string_split(c, ' ') AS p
        FROM (SELECT line_no, line,
                     CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS c
              FROM freq_lines)
        WHERE length(c) > 0)
), freq_parsed AS (
  SELECT *, CASE WHEN NOT missing AND regexp_full_match(count_text, '[0-9]+') THEN TRY_CAST(count_text AS BIGINT) END AS df
  FROM freq_fields
), freq_status AS (
  SELECT *, min(df) OVER (PARTITION BY term) AS lo, max(df) OVER (PARTITION BY term) AS hi FROM freq_parsed
), dfreq AS (
  SELECT DISTINCT term, df FROM freq_status WHERE NOT missing AND df IS NOT NULL AND lo = hi
)
SELECT line_no, line, CASE WHEN missing THEN 'missing_field' WHEN df IS NULL THEN 'bad_count' ELSE 'conflict' END AS reason
FROM freq_status WHERE missing OR df IS NULL OR lo <> hi
