"""Structured Streaming jobs: history ingestion, a live target encoding, request quarantine and scoring.

Every stream reads Parquet deliveries with a fixed schema, keeps its progress and state in a
checkpoint folder and writes through an exactly-once sink, so a stopped job restarts where it left
off without losing or repeating rows.
"""
