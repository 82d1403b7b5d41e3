"""I/O for input tables, result tables, record files and shared storage."""
