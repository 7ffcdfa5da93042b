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
), stem_fields AS (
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
), tf AS (
  SELECT tok.doc_id, s.stem AS term, count(*) AS tf
  FROM tok JOIN stems s ON s.word = tok.token WHERE s.stem <> 'NULL' GROUP BY 1, 2
)
SELECT r.doc_id, CAST(coalesce(max(tf.tf), 0) AS BIGINT) AS max_tf, CAST(count(tf.term) AS BIGINT) AS n_terms,
       CAST(coalesce(sum(tf.tf), 0) AS BIGINT) AS n_kept
FROM reviews r LEFT JOIN tf USING (doc_id) GROUP BY r.doc_id
