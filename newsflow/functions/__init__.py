"""Column-level helpers: each takes and returns a ``pyspark.sql.Column``.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and are shared by batch and streaming jobs.
"""
