"""Structured Streaming jobs that keep tables current as rows arrive.

Each job reads a folder of Parquet files as a stream with an explicit
schema, processes micro-batches with ``foreachBatch`` and keeps its
progress in a checkpoint folder, so a stopped job restarts where it left
off.  Batch writes go through idempotent keyed merges, so a batch that is
replayed after a failure leaves the tables as they were.
"""
