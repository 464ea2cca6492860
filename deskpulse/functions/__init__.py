"""Builders for scalar and aggregate Spark SQL expression strings.

Each function takes column names or expressions and returns an expression for ``selectExpr``,
``where`` or ``spark.sql``. All use only Spark built-ins and are independent of the session time zone.
"""
