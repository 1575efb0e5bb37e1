"""Streaming jobs that update tables incrementally. Late rows are included, and arrival order doesn't affect results.

Each job takes a streaming DataFrame and a dedicated ``root`` directory for its tables and checkpoints. By default it
processes the available data and returns; with ``every`` it keeps running at that trigger interval.
"""
