"""Scalar expression builders that take and return Spark SQL strings for evaluation in the JVM.

Strings are used instead of `Column` trees because they need one JVM call per expression rather
than one per operator, and because they work with both `selectExpr` and `spark.sql`.
"""
