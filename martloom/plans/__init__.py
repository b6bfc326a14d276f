"""Read-only analyses. A plan takes ``(spark, source)`` and returns a DataFrame.

Each plan module has a matching ``*_sql`` module with DuckDB reference queries, written for
clarity rather than scale. The tests compare the results of the two.
"""
