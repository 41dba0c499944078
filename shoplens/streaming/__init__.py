"""Incremental jobs: streams of appended rows and files, with saved progress."""
