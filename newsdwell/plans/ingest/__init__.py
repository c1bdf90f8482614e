"""Event ingestion from live feeds, daily partitions and warehouse extracts."""
