"""Readers and writers: raw tables, CSV and text files, Parquet sinks."""
