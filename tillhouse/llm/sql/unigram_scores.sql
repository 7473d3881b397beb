WITH tokens AS (
    -- No word holds a space, so a space can stand for the end. Which ids are held out is given as a table.
    SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_ids) AS held_out, unnest(list_append(words, ' ')) AS token
    FROM folded_words
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS types FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 1) / (train_tokens + types + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
