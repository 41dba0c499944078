"""Reusable DataFrame operators: windows, joins, sampling, de-duplication, graphs."""
