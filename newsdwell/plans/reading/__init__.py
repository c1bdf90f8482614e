"""Device activity metrics: reads, engagement, notification counts and reach."""
