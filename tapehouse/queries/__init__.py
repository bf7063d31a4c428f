"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

A query that wraps a job runs it against a temporary lakehouse and returns the rows it wrote. To
persist the tables, run the job directly from `tapehouse.plans` or the command line.

Most queries have a .sql file of the same name alongside them. It is a reference implementation in
plain DuckDB SQL, not optimized for scale, that the tests compare the query's output against.
"""
