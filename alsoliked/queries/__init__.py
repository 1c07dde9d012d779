"""Predefined queries that run the library on a data directory (see ``alsoliked.sources.tables``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Intermediate files and tables are
written to scratch space and kept for the lifetime of the application. For queries expressible in
SQL, the corresponding ``*_sql`` module contains an equivalent DuckDB statement, and the tests
compare the two results.
"""
