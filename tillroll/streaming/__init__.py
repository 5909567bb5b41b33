"""Incremental and streaming forms of the cleaning job (Structured Streaming)."""
