SELECT doc_id, first(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = first(doc_id) OVER ranked AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, coalesce(text, '') AS whole, regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
WINDOW ranked AS (PARTITION BY content ORDER BY length(whole) DESC, doc_id)
