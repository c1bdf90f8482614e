SELECT story_id, generate_subscripts(embedding, 1) AS dimension, unnest(embedding) AS element FROM ${story_vectors}
