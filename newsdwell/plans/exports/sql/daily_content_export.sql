SELECT coalesce(staged.similar_group_id, hash_id) AS content_id, is_recommendable, title, content, news_type,
       author, staged.categories, hashtags, image_url, video_url, available_location, created_ms,
       epoch_us(updated_at) // 1000 AS updated_ms, news_language, source_name, with_video, is_ad
FROM ${article_catalog} AS staged JOIN articles USING (hash_id)
WHERE created_at < '2024-03-27 18:30:00'
QUALIFY row_number() OVER (PARTITION BY content_id ORDER BY created_ms DESC, hash_id) = 1
