"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a writer that is ready to start, so the caller
chooses the trigger. All jobs resume from their checkpoint without losing or duplicating rows.
"""
