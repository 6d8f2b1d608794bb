"""Scalar helpers that take and return Spark SQL expression strings.

Strings are easy to compose, work in `selectExpr`, `where` and ad hoc SQL, and need only one JVM call even for
a table with dozens of columns. Data values are never interpolated into them.
"""
