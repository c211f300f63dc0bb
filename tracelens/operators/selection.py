"""Exact order statistics of large groups without sorting a group in one task.

Values are counted per interval of their logarithm first.  The counts, a
bounded number per group, tell in which interval the wanted rank lies, and
only the distinct values of that interval are put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Intervals per factor e; a value is within 0.1% of all others in its interval.
PER_E = 1000
_LEAST_LOG = 746 * PER_E


def log_interval(value: Column) -> Column:
    """A whole number that never falls when ``value`` rises, for any number other than NaN."""
    size = F.floor(F.log(F.least(F.abs(value), F.lit(1.7976931348623157e308))) * PER_E) + _LEAST_LOG
    return F.when(value == 0, F.lit(0)).when(value > 0, size).otherwise(-size).cast("int")


def _counted(df: DataFrame, keys: Sequence[str], value: str, sums: Mapping[str, str]) -> tuple[DataFrame, DataFrame]:
    """Rows per distinct value, and per interval of values."""
    per_value = (df.where(F.col(value).isNotNull()).groupBy(*keys, log_interval(F.col(value)).alias("__interval"), value)
                 .agg(F.count(F.lit(1)).alias("__n"), *[F.sum(x).alias(name) for name, x in sums.items()]))
    per_interval = per_value.groupBy(*keys, "__interval").agg(F.sum("__n").alias("__m"),
                                                              *[F.sum(name).alias(name) for name in sums])
    return per_value.drop(*sums), per_interval


def exact_percentile(df: DataFrame, keys: Sequence[str], value: str, percent: int, name: str,
                     count: str = "count", sums: Mapping[str, str] | None = None) -> DataFrame:
    """The smallest value of each group that at least ``percent`` percent of its rows do not exceed.

    Returns the keys, ``name``, the group's number of rows and the ``sums`` of
    further columns.  Rows without a value are left out; keys must not be null.
    """
    keys, sums = list(keys), sums or {}
    per_value, per_interval = _counted(df, keys, value, sums)
    group, rising = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("__interval")
    enough = lambda reached: reached * 100 >= F.col(count) * percent
    placed = (per_interval.withColumns({count: F.sum("__m").over(group), "__upto": F.sum("__m").over(rising),
                                        **{s: F.sum(s).over(group) for s in sums}})
              .where(enough(F.col("__upto")) & ~enough(F.col("__upto") - F.col("__m")))
              .select(*keys, "__interval", count, *sums, (F.col("__upto") - F.col("__m")).alias("__before")))
    inside = Window.partitionBy(*keys, "__interval").orderBy(value)
    return (per_value.join(placed, [*keys, "__interval"])
            .withColumn("__upto", F.col("__before") + F.sum("__n").over(inside))
            .where(enough(F.col("__upto")) & ~enough(F.col("__upto") - F.col("__n")))
            .select(*keys, F.col(value).alias(name), count, *sums))


def top_percent_sum(df: DataFrame, keys: Sequence[str], value: str, percent: int, name: str) -> DataFrame:
    """The sum of each group's ``percent`` percent largest values, their number rounded up.

    Rows without a value are left out; keys must not be null.
    """
    keys = list(keys)
    per_value, per_interval = _counted(df, keys, value, {"__sum": value})
    group, falling = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy(F.desc("__interval"))
    wanted = F.call_function("div", F.sum("__m").over(group) * percent + 99, F.lit(100))
    ranked = per_interval.withColumns({"__wanted": wanted, "__before": F.sum("__m").over(falling) - F.col("__m")}).where(
        F.col("__before") < F.col("__wanted"))
    whole = F.col("__before") + F.col("__m") <= F.col("__wanted")
    inside = Window.partitionBy(*keys, "__interval").orderBy(F.desc(value))
    room = F.col("__wanted") - F.col("__before") - (F.sum("__n").over(inside) - F.col("__n"))
    last = (per_value.join(ranked.where(~whole).select(*keys, "__interval", "__wanted", "__before"), [*keys, "__interval"])
            .select(*keys, (F.greatest(F.lit(0), F.least(F.col("__n"), room)) * F.col(value)).alias("__sum")))
    return ranked.where(whole).select(*keys, "__sum").unionByName(last).groupBy(*keys).agg(F.sum("__sum").alias(name))
