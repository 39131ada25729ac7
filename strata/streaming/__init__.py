"""Structured Streaming jobs over landing folders of files.

Every job runs with ``trigger(availableNow=True)``: it processes whatever has
landed since its last run and stops, and its checkpoint folder records the
files and state it has seen. Running it again after a stop resumes from there,
so each file is read once. Sinks are either the Parquet file sink (exactly
once through its commit log) or ``foreachBatch`` writes that overwrite their
own ``batch_id`` partition, so a retried micro-batch replaces its own output
instead of adding to it.
"""
