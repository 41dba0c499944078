"""Batch jobs over the shop's tables: sales, orders, people, survey and web logs."""
