"""viewlake: curate overlapping repository traffic snapshots into daily metrics on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark's
built-in DataFrame expressions, so Catalyst prunes columns, pushes filters into
the scan and keeps the work inside whole-stage code generation.
"""

__all__ = ["session"]
