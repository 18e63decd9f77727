"""Predefined queries that take a Spark session, a directory of Parquet inputs and a study.

Queries that write tables use a new directory under `spark.checkpoint.dir`; the jobs in
`gridlapse.plans` take an output directory instead. Each module has a companion `_sql` module with
equivalent DuckDB SQL for the default study, which the tests use as a reference.
"""
