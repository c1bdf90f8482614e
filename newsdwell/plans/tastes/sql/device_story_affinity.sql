WITH reads AS (
    SELECT device_id, story_id, max(time_spent) AS seconds FROM ${english_views} GROUP BY ALL
)
SELECT device_id, story_id, list_dot_product(one.embedding, other.embedding) AS dot_product,
       dot_product / nullif(sqrt(list_dot_product(one.embedding, one.embedding)
                                 * list_dot_product(other.embedding, other.embedding)), 0) AS cosine,
       seconds
FROM reads JOIN ${stored_device_vectors} AS one USING (device_id) JOIN ${story_vectors} AS other USING (story_id)
