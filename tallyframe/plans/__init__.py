"""Predefined jobs over the stored tables.

Each job takes a SparkSession and the table directory and returns a DataFrame. Jobs that write results also take an
`output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

Where a module's results can be expressed in SQL, a sibling `_sql` module provides DuckDB reference queries.
The tests compare the two implementations.
"""
