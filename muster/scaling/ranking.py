"""Top-k and frequent-item queries that avoid sorting a large group in a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of tasks that merge the per-partition sketches before the final merge.
_MERGE_TASKS = 64

# A frequent-items sketch tracking k values has a maximum count error of _SKETCH_ERROR * n_rows / k.
_SKETCH_ERROR = 3.5


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``place``.

    Spark applies the limit before and after the shuffle, so no task receives a large group in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= k)


def estimate_frequent_values(
    df: DataFrame, value: Column, min_share: float, max_error: float
) -> DataFrame:
    """Estimate which values occur in at least ``min_share`` of the rows, returning ``(value, n)``.

    Makes a single pass and shuffles only fixed-size sketches, regardless of cardinality. The error
    in each count ``n`` is at most ``max_error`` times the total row count.
    """
    k = math.ceil(1 / min_share)
    max_items_tracked = F.lit(math.ceil(_SKETCH_ERROR / max_error))
    merge_task = F.pmod(F.spark_partition_id(), F.lit(_MERGE_TASKS))
    sketch = F.call_function("approx_top_k_accumulate", "value", max_items_tracked)
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(k))
    return (
        df.select(value.alias("value"), merge_task.alias("task"))
        .groupBy("task")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_rows"))
        # A global aggregate would also run on empty partitions, where merging sketches fails.
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("n_rows").alias("n_rows"))
        .select(F.inline("top").alias("value", "n"), "n_rows")
        .where(F.col("n") >= F.col("n_rows") * min_share)
        .drop("n_rows")
    )
