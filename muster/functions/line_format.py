"""Line protocol formatting for a time-series store: ``measurement,tag=value field=1,field=2``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _replace_line_breaks(text: Column | str) -> Column:
    return F.translate(text, "\r\n", "  ")


def _escape_separators(text: Column | str, separators: str) -> Column:
    return F.regexp_replace(_replace_line_breaks(text), f"[{separators}]", r"\\$0")


def replace_spaces_with_underscores(text: Column | str) -> Column:
    """Replace each space or line break with an underscore."""
    return F.translate(text, " \r\n", "___")


def series(
    measurement: Column, tags: Mapping[str, Column | str] | None = None
) -> Column:
    """Build the series key from a measurement and its tags.

    Tags with null or empty values are omitted. Returns null if the measurement is null.
    """
    tag_pairs = [
        F.concat(
            F.lit(","),
            _escape_separators(F.lit(key), ", ="),
            F.lit("="),
            F.when(F.length(value) > 0, _escape_separators(value, ", =")),
        )
        for key, value in (tags or {}).items()
    ]
    return F.concat(_escape_separators(measurement, ", "), F.concat_ws("", *tag_pairs))


def field(name: Column, value: Column | str) -> Column:
    """Format an integer or boolean (as 1 or 0) as ``name=value``. A null value returns null."""
    value_col = F.col(value) if isinstance(value, str) else value
    return F.concat(
        _escape_separators(name, ", ="),
        F.lit("="),
        value_col.cast("long").cast("string"),
    )


def line(series_key: Column, *fields: Column) -> Column:
    """Build a line from the non-null fields, or null if the series key or every field is null."""
    text = F.concat(series_key, F.lit(" "), F.concat_ws(",", *fields))
    return F.when(F.coalesce(*fields).isNotNull(), text)
