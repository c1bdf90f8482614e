SELECT story_id, arg_max(embedding, embed_date) AS embedding
FROM ${valid_article_vectors}
WHERE story_id <> ''
GROUP BY story_id
