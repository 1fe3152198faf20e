"""Ready-to-run queries over a directory of tables, each a function of `(spark, data_dir)`.

Queries that write data take an `output` directory and return the data read back from it. If
`output` is omitted, they write to a new directory under `spark.checkpoint.dir`.

The `*_sql` modules provide equivalent DuckDB SQL, used as the reference implementation in tests.
"""
