SELECT *, split_part(hash_id, '-', 1) AS story_id FROM articles WHERE story_id <> ''
