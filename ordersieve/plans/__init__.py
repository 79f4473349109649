"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The input tables are declared in ``ordersieve.sources.tables``. Queries that write output also take
an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a ``_sql`` counterpart with reference implementations in DuckDB SQL. These are
written for clarity rather than scale, and the tests compare the results of the two.
"""
