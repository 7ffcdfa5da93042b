WITH lex_checked AS (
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
)
SELECT entry_id, text, field,
       CASE field WHEN 'pleasantness' THEN pleasantness WHEN 'attention' THEN attention
                  WHEN 'sensitivity' THEN sensitivity WHEN 'aptitude' THEN aptitude
                  WHEN 'polarity' THEN polarity ELSE intensity END AS value
FROM lex_checked WHERE field IS NOT NULL
