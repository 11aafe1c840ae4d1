"""Operators that turn a crawl into training data: scoring, deduplication, decontamination, auditing and mixing.

Each operator has its own module and takes DataFrames. `queries` applies them to stored tables. Nothing else in
the library imports this package.
"""
