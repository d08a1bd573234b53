"""Join helpers with size-aware broadcasting and skew handling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from muster.scaling.ranking import estimate_frequent_values

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_BROADCAST_ROWS = 250_000
# Broadcast limit on the measured, uncompressed size of non-numeric columns (strings, arrays, etc.).
MAX_MEASURED_BYTES = 32 * 1024 * 1024

# A key is hot if it alone would fill a shuffle partition, with that fraction of the rows clamped
# to these bounds. It must also have enough rows to justify a separate join.
MIN_HOT_SHARE = 0.0002
MAX_HOT_SHARE = 0.01
MIN_HOT_ROWS = 2_000

# Number of salt buckets for keys that are hot on both sides of a join.
N_SALTS = 64


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` without running a Spark job.

    The estimate ignores filter selectivity and multiplies the sizes of join inputs unless one of
    them is known to be unique on the join key.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a lookup table if its source files are small; otherwise return it unchanged."""
    return (
        F.broadcast(lookup)
        if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
        else lookup
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Run a job to check that the actual row count and size of ``df`` fit the broadcast limits."""
    non_numeric = [
        field.name for field in df.schema if not isinstance(field.dataType, NumericType)
    ]
    row_bytes = (
        F.octet_length(F.to_json(F.struct(*non_numeric))) if non_numeric else F.lit(0)
    )
    n_rows, total_bytes = df.agg(F.count("*"), F.sum(row_bytes)).first()
    return n_rows <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_MEASURED_BYTES


def broadcast_if_measured_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it passes :func:`is_broadcastable`; otherwise leave the join to AQE."""
    return F.broadcast(df) if is_broadcastable(df) else df


def get_distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys for use in :func:`semi_join`, with a broadcast hint if small."""
    return broadcast_if_measured_small(df.select(*keys).distinct())


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys`` on all columns of ``keys``, preserving column order."""
    return df.join(keys, keys.columns, "left_semi").select(*df.columns)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of at most ``1 / MIN_HOT_SHARE`` hot keys, found in a single pass."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_share = min(max(1 / n_partitions, MIN_HOT_SHARE), MAX_HOT_SHARE)
    frequent = estimate_frequent_values(
        df, F.xxhash64(*keys), min_share, max_error=min_share / 2
    )
    return [row.value for row in frequent.where(F.col("n") >= MIN_HOT_ROWS).collect()]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str = "inner",
    hot: list[int] | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, handling hot keys in a separate broadcast or salted join.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle, which rules out the common case of joining to an aggregate on the same key. Without
    hot keys this is a regular join.

    Args:
        left: The potentially skewed side. Null can be a hot key like any other value.
        right: The other side, with join keys of the same names and types.
        keys: The join columns.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        hot: Precomputed result of :func:`find_hot_keys`, if available. Affects only performance,
            never the join result.
    """
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(
            f"the keys {keys} would hash differently, as their types differ"
        )
    hot = find_hot_keys(left, keys) if hot is None else hot
    if not hot:
        return left.join(right, keys, how)
    is_hot = F.xxhash64(*keys).isin(hot)
    non_skewed = left.where(~is_hot).join(right.where(~is_hot), keys, how)
    return non_skewed.unionByName(
        _join_hot_keys(left.where(is_hot), right.where(is_hot), keys, how)
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Broadcast join a stored lookup table if its files are small; else use :func:`skew_join`."""
    if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup), keys, how)
    return skew_join(df, lookup, keys, how)


def two_way_skew_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Run an inner :func:`skew_join` on keys, such as names, that may be hot on either side."""
    hot_keys = find_hot_keys(right, keys)
    if not hot_keys:
        return skew_join(left, right, keys)
    is_hot = F.xxhash64(*keys).isin(hot_keys)
    joined = skew_join(left.where(~is_hot), right.where(~is_hot), keys)
    return joined.unionByName(
        _join_hot_keys(right.where(is_hot), left.where(is_hot), keys, "inner")
    )


def _join_hot_keys(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join hot-key rows by broadcasting the right side, or by salting if it is too large."""
    if how in ("left_semi", "left_anti"):
        right = right.select(*keys).distinct()
    if is_broadcastable(right):
        return left.join(F.broadcast(right), keys, how)
    salted = left.withColumn("_salt", F.pmod(F.hash(F.struct("*")), F.lit(N_SALTS)))
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
