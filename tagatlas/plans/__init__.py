"""Predefined queries over a data directory, each called as ``query(spark, data_dir)``.

Queries that write data take an ``output`` location, and streaming queries take a ``schedule``.
Where a query can be expressed in SQL, an equivalent DuckDB statement is defined alongside it as its
specification; the tests assert that both return the same rows.
"""
