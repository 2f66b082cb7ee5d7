"""Predefined queries. Each takes a SparkSession and an input folder, and returns a DataFrame.

Queries that run a job write its outputs to the scratch folder; call the job with your own `Settings` to retain
them. Each `*_sql` module holds the DuckDB reference SQL that defines the corresponding queries' expected results.
"""
