"""Readers and writers for raw files: header CSV, JSON payloads, Parquet tables."""
