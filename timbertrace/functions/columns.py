"""Scalar column expressions shared by the facts and reports.

Every function returns a :class:`pyspark.sql.Column` built from Spark's built-in
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def z(c: str | Column) -> Column:
    """The value, or 0 when it is NULL or the row had no match."""
    return F.coalesce(col(c), F.lit(0))


def flag(condition: Column) -> Column:
    """0/1 integer that is never NULL: 1 only when ``condition`` is true."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def is_true(c: str | Column) -> Column:
    """True only for a true value; NULL counts as not true."""
    return col(c).eqNullSafe(F.lit(True))


def not_true(c: str | Column) -> Column:
    """True for false and NULL."""
    return ~col(c).eqNullSafe(F.lit(True))


def round_half_up(c: str | Column, places: int, precision: int = 18) -> Column:
    """Rounds half away from zero and casts to ``decimal(precision, places)``."""
    return F.round(col(c), places).cast(f"decimal({precision},{places})")


def percentage(numerator: str | Column, denominator: str | Column, places: int = 1,
               precision: int = 8) -> Column:
    """100 × numerator / denominator rounded half up; NULL unless denominator > 0."""
    # decimal(22,4) operands keep 12 decimals in the quotient, so rounding to one
    # place is not disturbed by an earlier rounding of the division itself.
    num, den = col(numerator), col(denominator)
    ratio = F.lit(100).cast("decimal(3,0)") * num.cast("decimal(22,4)") / den.cast("decimal(22,4)")
    return F.when(den > 0, F.round(ratio, places)).cast(f"decimal({precision},{places})")


def contract_number(prefix: str | Column, number: str | Column) -> Column:
    """Optional prefix followed by the number; NULL when the number is NULL."""
    return F.concat(F.coalesce(col(prefix), F.lit("")), col(number).cast("string"))


def waybill_number(prefix: str | Column, number: str | Column, suffix: str | Column) -> Column:
    """Prefix, number and suffix, each optional: the empty string when all are missing."""
    return F.concat(
        F.coalesce(col(prefix), F.lit("")),
        F.coalesce(col(number).cast("string"), F.lit("")),
        F.coalesce(col(suffix), F.lit("")),
    )


def clean_comment(c: str | Column) -> Column:
    """Strips leading and trailing spaces (U+0020 only) and turns '' into NULL."""
    return F.nullif(F.trim(col(c)), F.lit(""))


def whole_number_text(c: str | Column) -> Column:
    """A measure rounded half away from zero to an integer, written without decimals."""
    return F.round(col(c).cast("decimal(38,4)"), 0).cast("long").cast("string")


DEFAULT_STOCK_SEARCH = (
    "https://erp.example/v3/Stock/Products?wt_order=number&wt_pagesize=100&wt_f_present=1"
)


def stock_link(base_url: str, height: str | Column, width: str | Column,
               length: str | Column) -> Column:
    """Stock search link for a free-stock row; NULL when any dimension is NULL."""
    return F.concat(
        F.lit(base_url),
        F.lit("&wt_f_height_purchase=%22"), whole_number_text(height),
        F.lit("%22&wt_f_width_purchase=%22"), whole_number_text(width),
        F.lit("%22&wt_f_length="), col(length).cast("string"),
        F.lit("&wt_f_comment=-&"),
    )


def month_start(c: str | Column) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    return F.trunc(col(c), "month")


def timestamp_literal(value: str | datetime) -> Column:
    """A TIMESTAMP_NTZ literal."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: str | date) -> Column:
    return F.lit(str(value)).cast("date")


def merged_text(c: str | Column, separator: str = " | ") -> Column:
    """Aggregate: distinct non-empty values in code-point order joined by ``separator``.

    NULL and '' are dropped; the result is NULL when nothing remains.
    """
    kept = F.when(col(c) != F.lit(""), col(c))
    return F.nullif(F.array_join(F.array_sort(F.collect_set(kept)), separator), F.lit(""))


def bucket(value: str | Column, bounds: list[tuple[int | None, int | None, str]]) -> Column:
    """Labels a number by inclusive ``(low, high, label)`` ranges (None = open end)."""
    v = col(value)
    expr = None
    for low, high, label in bounds:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (v >= low)
        if high is not None:
            cond = cond & (v <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
