"""Builders for column-level Spark SQL expressions.

Every function takes a SQL string, usually a column name, and returns a SQL string for `selectExpr`,
`where` or `F.expr`. The expressions are applied to dozens of columns at a time, and a string reaches
the JVM in one call, whereas the equivalent tree of `Column` objects would take hundreds.
"""
