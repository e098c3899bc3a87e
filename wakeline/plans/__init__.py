"""Named queries over a data folder. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A query applies the library's operators and jobs to input tables. Queries that write tables or run a stream use a new
scratch folder and return what was written; to keep the output, call the job directly with your own path.

Track queries also accept ``fixes``, the path of a stored fixes table, which is read instead of the raw reports.

Each module has a ``<module>_sql`` counterpart with DuckDB reference queries, and the tests check that the results match.
"""
