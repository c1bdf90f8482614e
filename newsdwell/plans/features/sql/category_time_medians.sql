SELECT entity AS category, grain, slot, avg_median, instances FROM ${time_medians} WHERE kind = 'category'
