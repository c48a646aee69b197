SELECT page_id, payload_bytes, payload_digest, if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
             if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), page_id) AS original
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
