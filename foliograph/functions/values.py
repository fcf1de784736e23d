"""Expressions for null handling and safe casting, and two helpers that avoid repeated evaluation."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coalesce_blank(value: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(value, F.lit(""))


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def coalesce_empty_array(values: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(values, F.array())


def any_non_empty(columns: list[str]) -> Column:
    """Return whether any of the string columns is neither null nor empty."""
    return F.concat_ws("", *columns) != ""


def strict_int(text: Column) -> Column:
    """Parse digits with an optional minus sign as an int; return null for other text or on 32-bit overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))


def strict_year(text: Column) -> Column:
    """Parse a year of exactly four digits; return null for values such as '2019a' or 'n.d.'."""
    return F.when(text.rlike(r"\A[0-9]{4}\z"), text.try_cast("int"))


def case_when(selector: Column, cases: Mapping[str, Column | str]) -> Column:
    """Return the value in `cases` whose key equals `selector`, or null. Values are columns or string literals."""
    case_expr = F
    for key, value in cases.items():
        case_expr = case_expr.when(selector == key, value)
    return case_expr


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_pushdown_barrier(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but uses a generator so predicate pushdown cannot inline `value` into later filters."""
    return df.withColumn(name, F.explode(F.array(value)))
