"""Null, NaN, range, date and number-text predicates.

A value is *missing* when it is NULL or, for floating point columns, NaN. Every
predicate here returns a non-NULL boolean so that rule flags never become NULL.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

# An optional sign and digits: the integer form of a CSV field.
INTEGER_TEXT = r"^[+-]?\d+\z"
# A decimal number with '.' as decimal point and an optional exponent.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# Boolean words in any letter case.
BOOLEAN_TEXT = r"^(?i)(true|false)\z"


def _is_float(dtype: DataType | None) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(col: Column, dtype: DataType | None = None) -> Column:
    """NULL, or NaN for floating point types (never NULL itself)."""
    if _is_float(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def is_present(col: Column, dtype: DataType | None = None) -> Column:
    """The negation of :func:`is_missing`; an empty string counts as present."""
    return ~is_missing(col, dtype)


def non_negative(col: Column, dtype: DataType | None = None) -> Column:
    """Present and >= 0. Text columns pass only when they convert to a number."""
    if isinstance(dtype, StringType):
        col = F.when(is_decimal_text(col), col.try_cast("double"))
        dtype = DoubleType()
    elif dtype is not None and not isinstance(dtype, NumericType):
        return F.lit(False)
    return F.coalesce(is_present(col, dtype) & (col >= 0), F.lit(False))


def _format_regex(fmt: str) -> str:
    """Turn a date pattern such as ``dd/MM/yyyy`` into an exact-shape regex."""
    out = []
    for ch in fmt:
        if ch in "yMd":
            out.append(r"\d")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + r"\z"


def valid_date(col: Column, fmt: str) -> Column:
    """True when the text has exactly the shape of ``fmt`` and names a real day."""
    shaped = F.coalesce(col.rlike(_format_regex(fmt)), F.lit(False))
    return shaped & F.coalesce(F.try_to_date(col, fmt).isNotNull(), F.lit(False))


def any_valid_date(col: Column, formats: tuple[str, ...] | list[str]) -> Column:
    """True when the text is a real day in at least one of ``formats``."""
    if not formats:
        return F.lit(False)
    flag = valid_date(col, formats[0])
    for fmt in formats[1:]:
        flag = flag | valid_date(col, fmt)
    return flag


def parse_date(col: Column, formats: tuple[str, ...] | list[str]) -> Column:
    """The first format that validates, as a date; NULL when none does."""
    return F.coalesce(*[F.when(valid_date(col, f), F.try_to_date(col, f)) for f in formats])


def is_integer_text(col: Column) -> Column:
    """Text that is an optional sign and digits within the 64-bit range."""
    return F.coalesce(col.rlike(INTEGER_TEXT) & col.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal_text(col: Column) -> Column:
    """Text that is a decimal number with '.' as decimal point."""
    return F.coalesce(col.rlike(DECIMAL_TEXT) & col.try_cast("double").isNotNull(), F.lit(False))


def is_boolean_text(col: Column) -> Column:
    """Text that is true or false in any letter case."""
    return F.coalesce(col.rlike(BOOLEAN_TEXT), F.lit(False))
