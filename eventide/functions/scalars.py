"""Scalar expressions shared by the operators.

Most are built-in column expressions (JVM-side, inside whole-stage
codegen).  Rendering a double in its shortest round-trip text is the one
vectorised Python helper, because the JVM's own rendering depends on the
Java version.
"""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT32_SPAN = 4_294_967_296
INT32_HALF = 2_147_483_648

# Separators of Java's "\\s" class: space, tab, LF, vertical tab, FF, CR.
ASCII_WHITESPACE_PATTERN = "[ \\t\\n\\x0B\\f\\r]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wrap_int32(x: Column) -> Column:
    """Two's-complement wrap of a BIGINT expression to the INT range."""
    return (F.pmod(x + F.lit(INT32_HALF), F.lit(INT32_SPAN)) - F.lit(INT32_HALF)).cast("int")


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts 2)."""
    return (F.octet_length(F.encode(_c(col), "UTF-16BE")) / 2).cast("int")


def string_hash_code(col: Column | str) -> Column:
    """The 32-bit string hash ``h = 31*h + unit`` over UTF-16 code units.

    Evaluated JVM-side: the string is encoded as UTF-16BE, read four hex
    digits per code unit, and folded with wrap-around at 32 bits.
    """
    hx = F.hex(F.encode(_c(col), "UTF-16BE"))
    n = (F.length(hx) / 4).cast("int")
    units = F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.conv(hx.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("bigint"))
    folded = F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + u + F.lit(INT32_HALF), F.lit(INT32_SPAN))
        - F.lit(INT32_HALF))
    return F.when(_c(col).isNull(), F.lit(None)).when(n == 0, F.lit(0)).otherwise(
        folded.cast("int"))


def split_keep_leading(col: Column | str, pattern: str) -> Column:
    """Split at every match of ``pattern``; trailing empty pieces are removed,
    leading and inner empty pieces are kept.  An empty string gives one empty
    piece; a string made only of separators gives none."""
    s = _c(col)
    parts = F.split(s, pattern, -1)
    nonempty_from_end = F.array_position(
        F.reverse(F.transform(parts, lambda x: x != F.lit(""))), True)
    keep = F.when(nonempty_from_end == 0, F.lit(0)).otherwise(
        F.size(parts) - nonempty_from_end + 1)
    return F.when(s.isNull(), F.lit(None)).when(s == F.lit(""), F.array(F.lit(""))) \
        .otherwise(F.slice(parts, 1, keep.cast("int")))


def digits_only_to_long(col: Column | str) -> Column:
    """A text made only of decimal digits as BIGINT; anything else is null."""
    s = _c(col)
    return F.when(s.rlike("^[0-9]+$"), s.try_cast("bigint"))


def seconds_text_to_ms(col: Column | str) -> Column:
    return F.try_multiply(digits_only_to_long(col), F.lit(1000).cast("bigint"))


def _shortest_text(x: float) -> str:
    """Shortest round-trip decimal in the JVM's layout (65.0, 1.0E7, 1.5E-4)."""
    if x != x:
        return "NaN"
    if x in (float("inf"), float("-inf")):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    # value = 0.d1d2... * 10^(point) with point = number of integer digits
    point = len(digits) + exp
    neg = "-" if sign else ""
    mag = abs(x)
    if 1e-3 <= mag < 1e7:
        if point <= 0:
            return f"{neg}0.{'0' * (-point)}{ds}"
        if point >= len(ds):
            return f"{neg}{ds}{'0' * (point - len(ds))}.0"
        return f"{neg}{ds[:point]}.{ds[point:]}"
    frac = ds[1:] or "0"
    return f"{neg}{ds[0]}.{frac}E{point - 1}"


@F.pandas_udf(T.StringType())
def double_text(v: pd.Series) -> pd.Series:
    """Vectorised shortest round-trip rendering of a DOUBLE column."""
    return v.map(lambda x: None if pd.isna(x) else _shortest_text(float(x)))


def double_text_or_null_word(col: Column | str) -> Column:
    """As :func:`double_text`, with ``'null'`` for a missing value."""
    return F.coalesce(double_text(_c(col)), F.lit("null"))


def reading_text(id_col: Column | str, ts_col: Column | str,
                 temp_col: Column | str) -> Column:
    """``SensorReading(id,timestamp,temperature)`` as a record prints."""
    return F.concat(F.lit("SensorReading("), F.coalesce(_c(id_col), F.lit("null")),
                    F.lit(","), F.coalesce(_c(ts_col).cast("string"), F.lit("null")),
                    F.lit(","), double_text_or_null_word(temp_col), F.lit(")"))
