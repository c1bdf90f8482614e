SELECT device_id, 'active' AS doc_status,
       epoch_ms(TIMESTAMP '2024-03-28 12:00:00') AS created_ms,
       epoch_ms(TIMESTAMP '2024-03-28 12:00:00') AS updated_ms,
       max(stability_label) FILTER (category = 'business') AS business,
       max(stability_label) FILTER (category = 'entertainment') AS entertainment,
       max(stability_label) FILTER (category = 'miscellaneous') AS miscellaneous,
       max(stability_label) FILTER (category = 'national') AS "national",
       max(stability_label) FILTER (category = 'politics') AS politics,
       max(stability_label) FILTER (category = 'science') AS science,
       max(stability_label) FILTER (category = 'sports') AS sports,
       max(stability_label) FILTER (category = 'startup') AS startup,
       max(stability_label) FILTER (category = 'technology') AS technology,
       max(stability_label) FILTER (category = 'world') AS world,
       max(stability_label) < 0 AS all_negative
FROM ${interest_stability_labels} JOIN ${master_rows} USING (device_id)
WHERE platform = 'ANDROID' AND tenant = 'en'
GROUP BY device_id
