"""Type coercion, deduplication and auditing of the raw feeds."""
