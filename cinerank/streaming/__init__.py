"""Structured Streaming jobs: live ingest, live statistics and real-time recommendations.

Every job reads a stream, keeps its progress and state in a checkpoint, and
writes each micro-batch into a partition named after its batch id with
dynamic overwrite, so a replayed batch replaces its own output instead of
duplicating it.  Readers see the published table through functions in
``cinerank.streaming.tables``.
"""
