"""Batch jobs.

Each job takes a SparkSession and a data directory, and returns a DataFrame. Jobs that write output also
take an ``output_dir``. Each module has a companion ``*_sql.py`` with a DuckDB SQL reference implementation,
independent of Spark, that the tests compare results against.
"""
