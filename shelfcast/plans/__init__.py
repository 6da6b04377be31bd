"""Predefined queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

They apply the operators and jobs to the tables in ``shelfcast.sources.tables``. Queries that persist a table
also accept a ``store_dir``; rerunning with the same directory resumes or updates the existing output. If it
is omitted, they write to a new path under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with the DuckDB reference queries used by the tests.
"""
