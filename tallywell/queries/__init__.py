"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that save tables or models write them to a new directory under ``spark.checkpoint.dir``.
"""
