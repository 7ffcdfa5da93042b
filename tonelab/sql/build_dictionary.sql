WITH lines_raw AS (
  SELECT *, file_path || '#' || CAST(line_no AS VARCHAR) AS doc_id
  FROM review_lines WHERE label_dir IN ('pos', 'neg')
), lines_first AS (
  SELECT doc_id, arg_min(line_id, struct_pack(t := ingested_at, i := line_id)) AS line_id, min(ingested_at) AS first_ingested_at,
         count(*) AS deliveries
  FROM lines_raw GROUP BY doc_id
), lines AS (
  SELECT f.doc_id, r.file_path, r.line_no, CASE WHEN r.label_dir = 'pos' THEN 1.0 ELSE 0.0 END AS label,
         r.text, r.written_at, f.first_ingested_at, f.deliveries
  FROM lines_first f JOIN lines_raw r ON r.line_id = f.line_id
), files AS (
  SELECT file_path AS doc_id, coalesce(text, '') AS text, text IS NULL AS unreadable FROM review_files
), reviews AS (
  SELECT doc_id, CASE WHEN label = 1.0 THEN 'pos' ELSE 'neg' END AS corpus, label, text FROM lines
  UNION ALL
  SELECT doc_id, 'test', CAST(NULL AS DOUBLE), text FROM files
), tok_lists AS (
  SELECT doc_id, corpus, regexp_extract_all(lower(text), '[^[:punct:][:space:]]+') AS t FROM reviews
), tok AS (
  SELECT doc_id, corpus, unnest(t) AS token, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos FROM tok_lists
)
SELECT token AS word FROM tok GROUP BY token HAVING count(DISTINCT corpus) = 3
INTERSECT SELECT word FROM english_words
