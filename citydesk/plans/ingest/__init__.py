"""Jobs that ingest raw source data into typed, up-to-date tables."""
