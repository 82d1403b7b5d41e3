"""Row-level column expressions, defined once and shared by all jobs."""
