"""Column expressions shared across operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise recompute or copy the value on every lambda invocation.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    escaped_names = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [F.col(f"`{name}`") for name in escaped_names]
