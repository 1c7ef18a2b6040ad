"""Predefined queries over the knowledge base tables. Each is a function of ``(spark, data_dir)``.

A query applies the library's operators to the tables in ``data_dir``, using the constants in ``settings``. Queries that
write files take an optional ``output`` folder, which defaults to a new path in the shared folder. If a result can be
expressed in SQL, an adjacent ``..._SQL`` constant holds the DuckDB reference query that the tests compare it against.
"""
