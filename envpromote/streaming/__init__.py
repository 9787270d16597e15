"""Structured Streaming jobs that incrementally update a table as rows arrive.

Each job's result is independent of input order, batch boundaries and restarts.
"""
