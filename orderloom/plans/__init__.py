"""Batch jobs that read data, apply operators and write tables."""
