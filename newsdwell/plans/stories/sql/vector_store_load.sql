WITH judged AS (
    SELECT story_id, embed_date, count(*) AS copies, embedding,
           CASE WHEN embedding IS NULL THEN 'missing'
                WHEN len(embedding) <> 50 THEN 'wrong_length'
                WHEN len([x FOR x IN embedding IF isfinite(x)]) < 50 THEN 'bad_element'
                ELSE 'valid' END AS verdict
    FROM article_vectors
    GROUP BY story_id, embed_date, embedding
)
SELECT story_id, embed_date, copies, verdict,
       verdict = 'valid' AND embed_date = max(embed_date) OVER (PARTITION BY story_id, verdict) AS is_current,
       CASE WHEN verdict = 'valid' THEN embedding END AS embedding
FROM judged
