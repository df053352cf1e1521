"""Batch jobs that write tables: ETL, analysis and updates to stored tables."""
