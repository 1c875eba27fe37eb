"""End-to-end jobs over CSV exports and stored tables. The CLI is a thin wrapper around these jobs."""
