SELECT story_id, hash_id, coalesce(title, '') || '.' || coalesce(content, '') AS encode_text,
       if(story_id IN (SELECT story_id FROM article_vectors), 'invalid', 'absent') AS reason,
       created_at::DATE AS publish_date
FROM ${eligible_articles}
WHERE story_id NOT IN (SELECT story_id FROM ${story_vectors})
QUALIFY hash_id = min(hash_id) OVER (PARTITION BY story_id)
