"""Ingestion pipelines that turn a key list into stored profiles."""
