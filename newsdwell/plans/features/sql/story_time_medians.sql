SELECT entity AS story_id, grain, slot, avg_median, instances FROM ${time_medians} WHERE kind = 'story'
