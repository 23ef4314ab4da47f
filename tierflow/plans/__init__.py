"""The three pipeline jobs: bronze ingestion, silver curation and gold aggregation."""
