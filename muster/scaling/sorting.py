"""Sort and deduplicate a large table in a single shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muster.scaling.joins import find_hot_keys
from muster.storage.scratch import materialize


def deduplicate_and_sort(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Compute ``df.distinct().orderBy(*sort_cols)`` with one shuffle instead of two.

    Duplicates land in the same range partition and are dropped there. Only rows with hot keys are
    deduplicated beforehand, since they would otherwise skew their partition.
    """
    # The input is read three times: to find hot keys, to sample range boundaries and to shuffle.
    df = materialize(df, "unsorted")
    if hot_keys := find_hot_keys(df, sort_cols):
        is_hot = F.xxhash64(*sort_cols).isin(hot_keys)
        df = df.where(~is_hot).unionByName(df.where(is_hot).distinct())
    other_cols = [name for name in df.columns if name not in sort_cols]
    row_num = F.row_number().over(
        Window.partitionBy(*sort_cols, *other_cols).orderBy(*sort_cols)
    )
    return (
        df.repartitionByRange(*sort_cols)
        .withColumn("_copy", row_num)
        .where(F.col("_copy") == 1)
        .drop("_copy")
        .orderBy(*sort_cols)
    )
