"""Structured Streaming jobs that incrementally update stored tables.

The jobs use no watermarks, so late data is never dropped and results do not depend on micro-batch
boundaries. Each job resumes from its checkpoint with exactly-once semantics.
"""
