"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a read-only folder of tables: either raw tables and lookups alone, or a built warehouse whose marts are
reused. Queries that write tables also take ``warehouse_dir``, where those tables and any streaming checkpoint are
persisted; without it they go to scratch storage.
"""
