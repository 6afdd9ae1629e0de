"""Readers for the pipeline's tables and streams, and idempotent sinks."""
