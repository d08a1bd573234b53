"""Read corpus tables from Parquet."""

from pyspark.sql import DataFrame, SparkSession

from muster.scaling.joins import estimate_size_bytes

_MIN_BYTES_PER_TASK = 1 << 20


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read ``<source>/<name>.parquet``.

    A single small file would be read by one task, so it is repartitioned across the cores. Text
    processing costs far more than the extra shuffle.
    """
    df = spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = estimate_size_bytes(df) // _MIN_BYTES_PER_TASK
    if 1 < n_tasks < 16 * n_cores and len(df.inputFiles()) == 1:
        return df.repartition(min(n_tasks, n_cores))
    return df
