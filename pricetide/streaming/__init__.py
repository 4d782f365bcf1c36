"""Structured Streaming jobs. Each can be stopped and restarted at any point without data loss or duplicates."""
