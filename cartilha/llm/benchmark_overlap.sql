-- uses: folded_documents
WITH texts AS (SELECT doc_id, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM folded_documents),
items AS (
  SELECT item_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
         regexp_extract_all(folded, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(10, len(words)) AS size
  FROM benchmark WHERE len(words) > 0),
windows AS (
  SELECT item_id, unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
  FROM items),
phrases AS (
  SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
         unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
  FROM texts, (SELECT DISTINCT size FROM items)),
hits AS (
  SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
  FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS place FROM phrases JOIN windows USING (phrase))
  GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
