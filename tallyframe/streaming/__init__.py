"""Structured Streaming jobs.

Each job stores its checkpoint and tables in one directory. Its `writer` method builds a `DataStreamWriter`
from the input streams; pass that to `batches.running` to keep it running, or to `batches.run_available_now` to
process all available data and stop. Every job resumes after a restart without losing or double-counting rows.
"""
