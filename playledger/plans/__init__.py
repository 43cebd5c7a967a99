"""Batch jobs that combine operators and write the results. Every job is idempotent."""
