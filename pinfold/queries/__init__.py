"""Named queries, each a function of ``(spark, data_dir)``.

``data_dir`` is a warehouse, or contains one ``<table>.parquet`` per table. It is read-only: a
query that runs a job uses a scratch warehouse under the session's checkpoint folder. The
``*_sql`` modules provide equivalent queries in DuckDB SQL, and the tests compare the results.
"""
