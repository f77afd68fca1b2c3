"""Structured Streaming ingestion of transcript files and evaluator answers."""
