"""I/O for raw feeds, uploaded files, curated tables, versioned tables and scratch storage."""
