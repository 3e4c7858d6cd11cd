"""Structured Streaming jobs: topic ingestion, running counts, feed polling and scoring.

Every job takes its source as a streaming DataFrame, a sink location and a
checkpoint location, and a ``trigger`` (default: the production interval; tests and
one-off runs pass ``{"availableNow": True}``).  Restarting with the same checkpoint
resumes after the last committed batch.
"""

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}
AVAILABLE_NOW = {"availableNow": True}
