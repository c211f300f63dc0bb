"""Small arithmetic and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ratio(part: Column | str, whole: Column | str) -> Column:
    """part / whole as a double; NULL instead of an error when whole is 0 or NULL."""
    return F.try_divide(_c(part).cast("double"), _c(whole).cast("double"))


def percent(part: Column | str, whole: Column | str) -> Column:
    """100 * part / whole as a double, NULL when whole is 0 or NULL."""
    return F.try_divide(_c(part).cast("double") * F.lit(100.0), _c(whole).cast("double"))


def percent_label(fraction: Column | str) -> Column:
    """Format a fraction as a percentage label with two decimals, e.g. ``'1.20%'``.

    The value is rounded half away from zero first, so the label does not
    depend on the formatter's own tie rule.  NULL stays NULL.
    """
    pct = F.round(_c(fraction) * F.lit(100.0), 2)
    return F.when(pct.isNotNull(), F.format_string("%.2f%%", pct))


def time_bucket(time: Column | str, width: int) -> Column:
    """Start of the fixed-width bucket holding ``time``, buckets counted from 0."""
    t = _c(time)
    return t - F.pmod(t, F.lit(width).cast("bigint"))


def grid_cell(value: Column | str, step: float) -> Column:
    """Index of the grid cell of width ``step`` holding ``value`` (floor division)."""
    return F.floor(_c(value) / F.lit(float(step))).cast("bigint")


def row_digest(df: DataFrame) -> Column:
    """A 64-bit hash of every column of a row, in which NULLs count too.

    Added to the columns a job needs, it tells apart rows that differ in the
    others, so exact copies can be dropped without moving whole rows.
    """
    parts: list[Column] = []

    def add(value: Column, kind: DataType) -> None:
        parts.append(value.isNull())
        if isinstance(kind, StructType):
            for field in kind:
                add(value.getField(field.name), field.dataType)
            return
        parts.append(value)
        if isinstance(kind, ArrayType):
            parts.extend([F.size(value), F.transform(value, lambda x: x.isNull())])

    for field in df.schema:
        add(F.col(field.name), field.dataType)
    return F.xxhash64(*parts)
