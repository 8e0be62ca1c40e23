"""Row-level helpers that return Spark SQL expression strings.

Pass the results to `selectExpr`, `where` or `pyspark.sql.functions.expr`. Strings are used instead
of `Column` objects because every `Column` operation is a JVM call, and the few hundred needed for
a feature table would take longer than running the query on a small cohort.
"""
