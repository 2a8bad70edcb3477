"""Operators: per-key aggregates, windows, moving frames, change logs, lateral joins."""
