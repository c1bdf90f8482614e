SELECT story_id, if(embed_date < '2024-03-15', 1, 2) AS run_no, embed_date, embedding
FROM ${valid_article_vectors}
WHERE story_id IN (SELECT story_id FROM ${eligible_articles})
QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY run_no, embed_date DESC) = 1
