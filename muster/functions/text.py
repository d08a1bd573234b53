"""Case-insensitive string comparisons, consistent with the management database."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def name_key(name: Column | str) -> Column:
    """Normalize a name, MAC or GUID for comparison by lowercasing and trimming trailing spaces."""
    return F.lower(F.rtrim(name))


def like(text: Column | str, pattern: Column | str) -> Column:
    """Apply a case-insensitive SQL LIKE. The ``%`` and ``_`` wildcards cannot be escaped."""
    like_pattern = F.replace(F.lower(F.lit(pattern)), F.lit("\\"), F.lit("\\\\"))
    return F.like(F.lower(text), like_pattern)


def contains(text: Column | str, substring: str) -> Column:
    """Return whether the text contains the literal ``substring``, ignoring case."""
    return F.lower(text).contains(substring.lower())


def qualified_name(host: Column | str, domain: Column | str) -> Column:
    """Return ``host.domain``, or null if either part is null."""
    return F.concat(host, F.lit("."), domain)
