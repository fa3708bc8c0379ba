"""Predefined queries over a data directory, each a function taking ``(spark, data_dir)``.

They connect the standard tables (``sources.tables``) to the operators and jobs. Queries that
write output store it under ``spark.checkpoint.dir``, then read it back and return it.

Each module has a ``*_sql`` counterpart with a DuckDB SQL reference implementation that follows
the formulas literally. The tests compare their results.
"""
