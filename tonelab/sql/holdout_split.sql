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
), h AS (
  SELECT doc_id, label, ('0x' || substr(md5('11:' || doc_id), 1, 8))::BIGINT AS h FROM lines
)
SELECT doc_id, label, h, CASE WHEN h / 4294967296.0 < 0.6 THEN 'train' ELSE 'test' END AS part FROM h
