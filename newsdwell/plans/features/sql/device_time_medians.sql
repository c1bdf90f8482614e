SELECT entity AS device_id, grain, slot, avg_median, instances FROM ${time_medians} WHERE kind = 'device'
