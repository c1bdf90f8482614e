WITH profiles AS ${notification_profile_export}, stored_labels AS (
    SELECT device_id, entry.category, max(entry.label) AS label
    FROM (SELECT device_id, unnest(category_group) AS entry FROM device_store)
    WHERE entry.category IS NOT NULL AND entry.label IS NOT NULL
    GROUP BY ALL
), entries AS (
    SELECT * FROM stored_labels
    WHERE device_id NOT IN (SELECT device_id FROM profiles)
       OR category NOT IN (SELECT category FROM ${core_categories})
    UNION ALL
    SELECT device_id, category, stability_label FROM ${interest_stability_labels}
    WHERE device_id IN (SELECT device_id FROM profiles)
), maps AS (
    SELECT device_id, list(category ORDER BY category) AS categories, list(label ORDER BY category) AS labels
    FROM entries
    WHERE device_id NOT IN (SELECT device_id FROM profiles WHERE all_negative)
    GROUP BY device_id
), documents AS (
    SELECT coalesce(device_store.device_id, profiles.device_id) AS device_id,
           if(device_store.device_id IS NULL, profiles.created_ms, device_store.created_ms) AS created_ms,
           coalesce(profiles.updated_ms, device_store.updated_ms) AS updated_ms
    FROM device_store FULL JOIN profiles ON profiles.device_id = device_store.device_id
)
SELECT device_id, coalesce(categories, []) AS categories, coalesce(labels, []) AS labels, created_ms, updated_ms
FROM documents LEFT JOIN maps USING (device_id)
