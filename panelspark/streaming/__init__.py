"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function takes a streaming DataFrame and an output location, and returns the
running query. Extracts can arrive months late and must not be dropped, so there are no watermarks:
the final table is the same regardless of input order and batching.
"""
