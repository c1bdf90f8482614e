SELECT story_id,
       (row_number() OVER (PARTITION BY story_id ORDER BY round(cosine, 9) DESC, other_id))::INTEGER AS neighbor_rank,
       other_id, cosine
FROM ${fresh_story_cosines}
WHERE cosine IS NOT NULL AND story_id <> other_id
QUALIFY neighbor_rank <= 10
