"""Batch jobs that process the registry, captured pages and profile table."""
