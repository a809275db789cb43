"""Structured Streaming jobs with restart-safe, storage-backed state."""
