SELECT file_path AS doc_id, coalesce(text, '') AS text, text IS NULL AS unreadable,
       CAST(CASE WHEN coalesce(text, '') = '' THEN 0
            ELSE length(text) - length(replace(text, chr(10), '')) + CASE WHEN ends_with(text, chr(10)) THEN 0 ELSE 1 END
       END AS BIGINT) AS n_lines
FROM review_files
