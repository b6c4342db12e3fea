"""Scalar expressions composed of built-in Spark functions.

Each function takes and returns Spark SQL strings, for use with `selectExpr`, `where` or `expr`. The tables
have hundreds of columns, and parsing a projection from SQL is about ten times faster than building it
from `Column` objects, which costs a JVM round trip per node.
"""
