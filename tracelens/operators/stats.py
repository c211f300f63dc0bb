"""Aggregate operators: counts, rates, correlation, regression, histograms, grids.

All of them are single aggregations with partial (map-side) combination, so a
hot key costs one partial row per input partition rather than a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracelens.functions.expressions import grid_cell, ratio


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def frequency(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key (NULL keys form their own group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_per(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str) -> DataFrame:
    """Exact number of distinct non-null values (or tuples) of ``columns`` per key."""
    return df.groupBy(*keys).agg(F.count_distinct(*[F.col(c) for c in columns]).alias(name))


def approx_distinct_per(df: DataFrame, keys: Sequence[str], columns: Sequence[str], name: str,
                        lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values (tuples compared as tuples) per key.

    Uses HLL sketches (``hll_sketch_agg``): a group with few distinct values
    keeps a small exact list of hashes, and a large one a fixed array of
    2^lg_k registers (relative standard error about 1.04 / sqrt(2^lg_k), 0.8%
    for the default), so memory follows the data rather than the number of
    groups times a fixed register array.  Sketches merge map-side.
    """
    cols = [F.col(c) for c in columns]
    if len(cols) == 1:
        value = cols[0]
    else:
        # an unambiguous text key for the tuple: decimal values joined by a separator
        complete = F.greatest(*[c.isNull().cast("int") for c in cols]) == 0
        value = F.when(complete, F.concat_ws(":", *[c.cast("string") for c in cols]))
    return df.groupBy(*keys).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_k)), F.lit(0)).cast("double").alias(name))


def rate_by(df: DataFrame, keys: Sequence[str], predicate: Column, total: str = "total_count",
            matched: str = "matched_count", rate: str = "rate") -> DataFrame:
    """Total rows, rows matching ``predicate`` and their fraction, per key, in one pass.

    This replaces the join of two separate counts: the conditional count rides
    along in the same aggregation, and a key without matches reports 0.
    """
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias(total), F.count_if(predicate).alias(matched))
            .withColumn(rate, F.coalesce(ratio(matched, total), F.lit(0.0))))


def _complete(x: Column, y: Column) -> tuple[Column, Column]:
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x.cast("double")), F.when(both, y.cast("double"))


def pearson(x: Column | str, y: Column | str) -> Column:
    """Population Pearson coefficient over rows where both sides are present.

    0.0 when there are no such rows or either side is constant (instead of the
    division-by-zero error or NaN of the built-ins).  Clamped to [-1, 1]
    against rounding.
    """
    xs, ys = _complete(_c(x), _c(y))
    r = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.coalesce(r, F.lit(0.0))))


def least_squares(x: Column | str, y: Column | str) -> list[Column]:
    """slope, intercept and r_squared of y = slope * x + intercept (ordinary least squares).

    All NULL when x is constant or there are no complete pairs.
    """
    xs, ys = _complete(_c(x), _c(y))
    var_x = F.var_pop(xs)
    slope = F.when(var_x > 0, F.covar_pop(xs, ys) / var_x)
    intercept = F.avg(ys) - slope * F.avg(xs)
    r = F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
    r2 = F.when(var_x > 0, F.pow(F.coalesce(r, F.lit(0.0)), 2))
    return [slope.alias("slope"), intercept.alias("intercept"), r2.alias("r_squared")]


def density_grid(df: DataFrame, x: str, y: str, x_step: float, y_step: float) -> DataFrame:
    """Count rows per cell of a regular grid: a bounded summary of a scatter plot."""
    return (df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
            .groupBy(grid_cell(x, x_step).alias("x_bin"), grid_cell(y, y_step).alias("y_bin"))
            .agg(F.count(F.lit(1)).alias("point_count")))


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram over [min, max] with ``bins`` bins, empty bins kept.

    The maximum falls in the last bin; a single distinct value is widened by
    0.5 on both sides.  Minimum and maximum are scalar subqueries, so no row
    is moved to the driver and no join widens the data.  No rows for empty
    input.
    """
    values = df.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    bounds = values.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi"))).scalar()
    lo_raw, hi_raw = bounds.getField("lo"), bounds.getField("hi")
    lo = F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw)
    hi = F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw)
    width = (hi - lo) / F.lit(float(bins))
    counted = (values.select(F.least(F.floor((F.col("x") - lo) / width), F.lit(bins - 1))
                             .cast("int").alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias("frequency")))
    spark = df.sparkSession
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counted, "bin", "left")
            .filter(lo_raw.isNotNull())
            .select("bin", (lo + F.col("bin") * width).alias("lower"),
                    (lo + (F.col("bin") + 1) * width).alias("upper"),
                    F.coalesce(F.col("frequency"), F.lit(0).cast("bigint")).alias("frequency")))


def approx_quantiles(df: DataFrame, column: str, levels: Sequence[float], names: Sequence[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (each one of the input values), rank error about 1/accuracy."""
    q = F.percentile_approx(F.col(column).cast("double"), list(levels), accuracy)
    return df.agg(q.alias("__q")).select(*[F.col("__q")[i].alias(n) for i, n in enumerate(names)])


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = None) -> DataFrame:
    """The first ``k`` rows in a total ``order``; optionally numbered 1..k.

    Planned as a per-partition top-k followed by a merge of at most ``k`` rows
    per partition, never a full sort.
    """
    top = df.orderBy(*order).limit(k)
    if rank is None:
        return top
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
