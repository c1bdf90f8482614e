SELECT story_id, story_embedding AS embedding,
       [coalesce(feature, 0) FOR feature IN [story_d, story_qd_slot, story_dw_slot, story_hd_slot,
                                             story_qd, story_hd, story_dw, story_wnd]] AS features,
       epoch_ms(TIMESTAMP '2024-03-28 12:00:00') AS updated_ms
FROM ${rated_reads}
QUALIFY row_number() OVER (PARTITION BY story_id ORDER BY last_ms DESC, device_id) = 1
