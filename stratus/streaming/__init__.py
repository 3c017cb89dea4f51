"""Structured Streaming jobs for the archive files and the live feed."""
