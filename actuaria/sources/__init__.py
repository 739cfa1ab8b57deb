"""Readers and writers: declared raw schemas, CSV with null tokens, Parquet, CSV and JSON sinks."""
