WITH kept AS (
    SELECT *, 'card' AS event_kind FROM ${house_views} WHERE event_name = 'TimeSpent-Front'
    UNION ALL BY NAME
    SELECT * EXCLUDE (search_term, custom_field3)
             REPLACE ('TimeSpent-Front' AS event_name, deck_time_ms / 1000 AS time_spent)
    FROM other_events
    WHERE event_kind = 'deck' AND other_events.event_name = 'Deck Card View' AND deck_type = 'DECK_CONTENT'
    UNION ALL BY NAME
    SELECT * EXCLUDE (card_position, time_spent, locality, district_code, custom_field3)
    FROM other_events
    WHERE event_kind = 'search' AND event_name = 'Search'
    UNION ALL BY NAME
    SELECT * EXCLUDE (search_term)
    FROM ${house_other_events}
    WHERE event_kind = 'other'
      AND event_name IN ('News Bookmarked', 'News Unbookmarked', 'News Shared', 'TimeSpent-Back', 'Video Ended')
)
SELECT device_id, event_name AS event_type, event_timestamp, event_date, hash_id,
       CASE WHEN event_kind = 'deck' THEN 'Deck'
            WHEN lower(coalesce(feed_category, '')) IN ('', 'null', 'unknown') THEN 'Unknown'
            WHEN feed_category = 'Bookmarks' THEN 'Bookmarks'
            ELSE coalesce(
                [feed FOR feed IN ['My Feed', 'All News', 'Unread', 'Top Stories', 'Trending', 'Bookmark']
                      IF feed_category IN (feed, lower(feed))][1],
                'Others') END AS feed_category,
       card_position, time_spent, search_term, platform, app_version, os_version, device_model, network_type,
       locality, district_code, coalesce(feed_type, '') AS traffic_source,
       CASE WHEN isfinite(try_cast(custom_field3 AS DOUBLE)) THEN try_cast(custom_field3 AS DOUBLE) END
           AS video_watch_duration
FROM kept
