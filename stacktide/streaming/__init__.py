"""Streaming jobs that update tables incrementally.

No job uses a watermark, because snapshots arriving months late must still be processed. Writes are
idempotent, so a micro-batch replayed after a restart doesn't duplicate results.
"""
