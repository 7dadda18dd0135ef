-- Each document's log10 probability under add-one smoothing of the training documents' tokens.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id,
           coalesce(crc32(doc_id::VARCHAR) % 7 = 2, false) AS held_out,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents
),
tokens AS (
    SELECT serial, doc_id, held_out,
           unnest(list_append(regexp_extract_all(body, '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM texts
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + kinds + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY serial, doc_id, held_out, train_tokens
