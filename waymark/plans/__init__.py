"""Batch jobs that read from a data directory and write tables."""
