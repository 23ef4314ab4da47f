"""Track what insert-only ingestion misses: record amendments, current state and version history."""
