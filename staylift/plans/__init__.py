"""Jobs that read tables from a data directory, apply operators and return a DataFrame.

Every job is called as `job(spark, data_dir)`. Most also accept `settings`. Jobs that write output
accept `out_dir`, which defaults to a new directory under `spark.checkpoint.dir`.

The `*_sql` modules reimplement the deterministic jobs in plain DuckDB SQL, serving as a readable
specification and as an independent reference for the tests.
"""
