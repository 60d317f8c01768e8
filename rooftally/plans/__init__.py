"""Batch jobs that read from sources, apply operators and write tables."""
