SELECT device_id, story_id, max(seconds) AS seconds FROM ${raw_view_ingest} GROUP BY ALL
