"""Device segmentation by reading behavior: monthly features, stable interests, cohorts and experiments."""
