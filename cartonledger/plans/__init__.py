"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write files or tables also
take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``. If a query can be expressed in plain
SQL, the equivalent statement is stored alongside it as ``<query>.sql``.
"""
