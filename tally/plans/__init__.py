"""Ready-made analyses, one module per business domain.

Every analysis is a function ``(spark, root, **parameters) -> DataFrame`` that
reads the raw tables under ``root`` (``<root>/<table>.parquet``) and returns a
lazy result. Literals of the original reports (years, k, names, thresholds)
are keyword parameters with those values as defaults.

Next to most analyses sits a DuckDB statement, ``<NAME>_SQL``, that states the
same result over views named like the raw tables. The test suite runs both
and compares them; the statements are a specification, not an execution path.
"""
