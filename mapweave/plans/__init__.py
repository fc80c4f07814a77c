"""Predefined jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that can be expressed in plain SQL have a constant, named after the job, with the equivalent DuckDB
query over the same tables. The tests compare each job's output with this reference query.
"""
