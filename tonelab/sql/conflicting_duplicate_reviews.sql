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
)
SELECT text, count(*) FILTER (WHERE label = 1.0) AS n_pos, count(*) FILTER (WHERE label = 0.0) AS n_neg,
       count(*) FILTER (WHERE label = 1.0) > 0 AND count(*) FILTER (WHERE label = 0.0) > 0 AS conflict,
       min(doc_id) AS first_doc_id
FROM lines WHERE len(regexp_extract_all(lower(text), '[^[:punct:][:space:]]+')) > 0
GROUP BY text HAVING count(*) >= 2
