SELECT DISTINCT * FROM article_vectors
WHERE len(embedding) = 50 AND len([x FOR x IN embedding IF isfinite(x)]) = 50
