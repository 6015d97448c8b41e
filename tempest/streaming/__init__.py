"""Structured Streaming jobs: incremental ingestion, monthly summaries and request scoring.

Every job reads a file-stream source with a declared schema, keeps its
progress in a checkpoint folder and writes through an exactly-once sink, so
stopping and restarting from the same checkpoint neither loses nor repeats
input rows.
"""
