"""Batch jobs that write data, taking their inputs and output paths as arguments.

Every job is idempotent and safe to rerun after an interruption.
"""
