"""Structured Streaming jobs that update tables incrementally.

Each stream is a function that takes a streaming DataFrame and a warehouse and returns a configured
writer, so the caller chooses the source and the trigger. ``jobs`` runs them over a table's files.
Every stream can be stopped at any point and restarted without losing or duplicating rows.
"""
