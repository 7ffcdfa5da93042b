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
), lex_checked AS (
  SELECT *,
    CASE WHEN NOT coalesce(regexp_full_match(pleasantness, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'), false) THEN 'pleasantness'
         WHEN NOT coalesce(regexp_full_match(attention, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'), false) THEN 'attention'
         WHEN NOT coalesce(regexp_full_match(sensitivity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'), false) THEN 'sensitivity'
         WHEN NOT coalesce(regexp_full_match(aptitude, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'), false) THEN 'aptitude'
         WHEN polarity IS NULL OR polarity NOT IN ('positive', 'negative') THEN 'polarity'
         WHEN NOT coalesce(regexp_full_match(intensity, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'), false) THEN 'intensity'
    END AS field
  FROM lexicon_entries
), lex AS (
  SELECT entry_id, text,
         CAST(CAST(trim(pleasantness) AS DOUBLE) AS FLOAT) AS pleasantness,
         CAST(CAST(trim(attention) AS DOUBLE) AS FLOAT) AS attention,
         CAST(CAST(trim(sensitivity) AS DOUBLE) AS FLOAT) AS sensitivity,
         CAST(CAST(trim(aptitude) AS DOUBLE) AS FLOAT) AS aptitude,
         polarity,
         CAST(CAST(trim(intensity) AS DOUBLE) AS FLOAT) AS intensity
  FROM lex_checked WHERE field IS NULL
), concepts AS (
  SELECT text AS word, arg_min(polarity, entry_id) AS polarity, arg_min(intensity, entry_id) AS intensity
  FROM lex GROUP BY text
)
SELECT s.stem,
       count(*) AS n_concepts,
       count(*) FILTER (WHERE c.polarity = 'positive') AS n_positive,
       count(*) FILTER (WHERE c.polarity = 'negative') AS n_negative,
       avg(CASE WHEN c.polarity = 'positive' THEN 1.0 ELSE -1.0 END) AS mean_polarity,
       avg(CAST(c.intensity AS DOUBLE)) AS mean_intensity
FROM stems s JOIN concepts c USING (word)
WHERE s.stem <> 'NULL'
GROUP BY s.stem
