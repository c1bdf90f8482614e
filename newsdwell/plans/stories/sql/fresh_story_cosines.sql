WITH fresh AS (
    SELECT *, sqrt(list_dot_product(embedding, embedding)) AS size
    FROM ${story_vectors} JOIN ${fresh_stories} USING (story_id)
)
SELECT story_id, other.story_id AS other_id,
       list_dot_product(embedding, other.embedding) / nullif(size * other.size, 0) AS cosine
FROM (SELECT *, unnest((SELECT list(fresh) FROM fresh)) AS other FROM fresh)
