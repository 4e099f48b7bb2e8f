"""Named queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

Queries that write tables start from empty ones in shared scratch space and return the data read back from them.
Where a result can be expressed in SQL, ``NAME.sql`` next to the code is the DuckDB reference that tests compare it to.
"""
