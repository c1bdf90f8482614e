SELECT * FROM ${story_articles}
WHERE news_language = 'english' AND publish_groups[1].country_code = 'IN'
