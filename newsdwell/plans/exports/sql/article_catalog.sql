WITH written AS (
    SELECT *, coalesce(trim(sponsored_by, ' '), '') <> '' AS sponsored,
           [entry FOR entry IN coalesce(categories, []) IF entry IS NOT NULL] AS named,
           [CASE WHEN regexp_full_match(piece, ' *[+-]?[0-9]+ *') THEN try_cast(piece AS DOUBLE) END
            FOR piece IN string_split(video_length, ':')] AS pieces
    FROM articles
    WHERE is_auto_gen IS NOT TRUE
)
SELECT hash_id,
       CASE WHEN limited_audience OR is_deleted OR sponsored
                 OR (news_type = 'VIDEO_NEWS' AND publisher_type IS DISTINCT FROM 'HOUSE')
            THEN 0 ELSE 1 END AS is_recommendable,
       (coalesce(trim(video_url, ' '), '') <> '')::INTEGER AS with_video,
       sponsored::INTEGER AS is_ad,
       CASE coalesce(location_level, 'DISTRICT') WHEN 'SUB_DISTRICT' THEN news_sub_district
            WHEN 'DISTRICT' THEN news_district WHEN 'STATE' THEN news_state END AS available_location,
       CASE WHEN len(pieces) > 1 THEN 60 * pieces[1] + pieces[2]
            WHEN isfinite(try_cast(video_length AS DOUBLE)) THEN try_cast(video_length AS DOUBLE)
       END AS video_seconds,
       CASE WHEN trim(similar_group_id, ' ') <> '' THEN similar_group_id END AS similar_group_id,
       CASE WHEN created_at >= '2024-03-14 18:30:00'
            THEN CASE publisher_type WHEN 'CREATOR' THEN named || ['creator']
                                     WHEN 'VENDOR' THEN named || ['vendor'] END
            WHEN group_vendor <> 'HOUSE' THEN named || ['vendor']
            ELSE categories END AS categories,
       epoch_us(created_at) // 1000 AS created_ms
FROM written
