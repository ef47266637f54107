"""Materialized tables updated incrementally by Structured Streaming as reports arrive."""
