SELECT device_id, device_embedding AS embedding,
       [coalesce(feature, 0) FOR feature IN [dev_d, dev_qd_slot, dev_dw_slot, dev_hd_slot,
                                             dev_qd, dev_hd, dev_dw, dev_wnd]] AS features,
       epoch_ms(TIMESTAMP '2024-03-28 12:00:00') AS updated_ms
FROM ${rated_reads}
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY last_ms DESC, story_id) = 1
