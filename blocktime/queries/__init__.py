"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a full job use a scratch lake in the session's shared directory and return the data they wrote.
"""
