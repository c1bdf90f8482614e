"""Device clustering by content preference, and story performance per cluster."""
