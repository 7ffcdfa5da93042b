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
), vocab AS (
  SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id
  FROM (SELECT DISTINCT stem AS term FROM stems)
), split AS (
  SELECT doc_id, label, CASE WHEN ('0x' || substr(md5('11:' || doc_id), 1, 8))::BIGINT / 4294967296.0 < 0.6
                        THEN 'train' ELSE 'test' END AS part FROM lines
), w AS (
  SELECT doc_id, term_id, 1 + ln(tf) AS weight FROM tf JOIN vocab USING (term)
), train AS (SELECT doc_id, label FROM split WHERE part = 'train'),
   n_terms AS (SELECT count(*) AS v FROM vocab),
   classes AS (SELECT * FROM (VALUES (0.0), (1.0)) c(label)),
   s_ct AS (SELECT label, term_id, sum(weight) AS s FROM w JOIN train USING (doc_id) GROUP BY 1, 2),
   stats AS (
     SELECT c.label,
            (SELECT count(*) FROM train t WHERE t.label = c.label) AS n_c,
            coalesce((SELECT sum(weight) FROM w JOIN train t USING (doc_id) WHERE t.label = c.label), 0) AS s_c
     FROM classes c
   ),
   model AS (
     SELECT st.label, v.term_id,
            ln((coalesce(s.s, 0) + 1) / (st.s_c + (SELECT v FROM n_terms))) AS theta,
            ln((st.n_c + 1) / CAST((SELECT count(*) FROM train) + 2 AS DOUBLE)) AS log_prior
     FROM stats st CROSS JOIN vocab v LEFT JOIN s_ct s ON s.label = st.label AND s.term_id = v.term_id
   ), test AS (SELECT doc_id, label FROM split WHERE part = 'test'),
   scores AS (
     SELECT t.doc_id, t.label,
            (SELECT log_prior FROM model WHERE label = 0.0 LIMIT 1)
              + coalesce((SELECT sum(w.weight * m.theta) FROM w JOIN model m USING (term_id)
                          WHERE w.doc_id = t.doc_id AND m.label = 0.0), 0) AS score_0,
            (SELECT log_prior FROM model WHERE label = 1.0 LIMIT 1)
              + coalesce((SELECT sum(w.weight * m.theta) FROM w JOIN model m USING (term_id)
                          WHERE w.doc_id = t.doc_id AND m.label = 1.0), 0) AS score_1
     FROM test t
   )
SELECT doc_id, label, score_0, score_1, CASE WHEN score_1 > score_0 THEN 1.0 ELSE 0.0 END AS prediction FROM scores
