"""Structured Streaming jobs: continuous ingest, capture extraction and opportunity alerting.

Each job reads a folder of Parquet files as a stream with a declared schema,
checkpoints its progress, and can be stopped and restarted at any time. Runs
use the ``availableNow`` trigger: everything that has landed is processed in
bounded micro-batches, then the query stops.
"""
