"""Structured Streaming jobs: the same operators driven micro-batch by micro-batch."""
