"""Scalar expressions that use only Spark built-in functions.

Functions with the ``_sql`` suffix take and return Spark SQL strings. They are applied to two dozen columns at a time,
and a single ``selectExpr`` builds that plan many times faster than the equivalent tree of ``Column`` objects.
"""
