"""Read releases, write extracts and mirrors, and ingest user-supplied geometry."""
