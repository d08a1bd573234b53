"""Column expressions for CASE WHEN rules, code lookups and null-safe aggregates."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def first_match(rules: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` rule, or ``default``."""
    case_expr = None
    for condition, value in rules:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def decode(code: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up a code in a small mapping, returning ``default`` for null or unmapped codes."""
    return first_match(
        ((code == key, value) for key, value in mapping.items()), default
    )


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Sum ``amount`` over the rows matching ``where``, returning 0 instead of null."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(
        F.sum(amount if where is None else F.when(where, amount)), F.lit(0)
    )
