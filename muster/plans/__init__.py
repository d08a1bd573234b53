"""Entry points for reports and jobs.

Each takes a SparkSession and an export directory, passes the exported tables to the operators, and
returns a DataFrame. Jobs that persist their result accept an ``output`` directory, which defaults
to a new directory under ``spark.checkpoint.dir``. Each module has a ``*_sql`` counterpart with a
DuckDB SQL reference implementation, which the tests compare the Spark results against.
"""
