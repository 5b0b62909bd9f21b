"""Ingest raw responses into staging tables."""
