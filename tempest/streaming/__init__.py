"""Structured Streaming jobs: keyed state, watermarked windows, moving frames."""
