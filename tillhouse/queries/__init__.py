"""Jobs and reports exposed as ``(spark, data_dir) -> DataFrame`` functions.

``data_dir`` is an export of the shop's raw inputs, laid out as described in ``dataset.Dataset``. Queries that write
tables use a new scratch folder, so they are isolated from each other and from any real lakehouse. For read-only
queries, ``data_dir`` may also be the root of a lakehouse or event store, in which case its stored tables are read.

The ``*_sql`` modules are independent reference implementations in DuckDB SQL. Tests compare them with the Spark results.
"""
