"""Neighbouring rows within per-entity event sequences.

An event log holds one row per state change of an entity (a machine, a task).
Many analyses need, for every row, the entity's next or previous row in time
order: intervals between events, outages, waiting times, gaps between
failures.

The obvious plan, ``lead(...).over(Window.partitionBy(entity).orderBy(time))``,
sends every row of an entity to one task.  One machine or job may hold a large
share of a log, so :func:`with_neighbor` first collapses exact copies of a
row into one row with a count (combined map-side, so a huge group of copies
never reaches one task), then splits each entity's sequence into
fixed-width time buckets:

1. a window partitioned by ``(entity, bucket)`` gives the neighbour for all
   rows but the first/last of each bucket;
2. the first and last rows of every bucket (at most two per non-empty
   bucket) go through a second, small window per entity ordered by bucket
   and position, which gives each edge row its neighbour in the adjacent
   non-empty bucket;
3. the edge rows so fixed replace their first-step versions (a union of two
   filters of the same windowed input, so the input is scanned and shuffled
   once).

The size of the largest window partition is thus bounded by the rows of one
entity in one bucket, by default an hour, instead of all rows of the entity.
Rows are shuffled once to meet their copies and once to their bucket; those on a
bucket's edge, which in a sparse log are most, go to their entity as well.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
# An hour of one entity's distinct rows fits into a task, however much of the log the entity owns.
# Sequences without keys are denser and pass finer levels.
DEFAULT_BUCKET_US = HOUR_US

_B, _RN, _LAST = "__seq_bucket", "__seq_pos", "__seq_last"


def _order_exprs(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _window(keys: Sequence[str], order: list[Column]):
    # Without keys the window spans the whole input; callers only do that on
    # inputs bounded by the number of time buckets.
    return (Window.partitionBy(*keys) if keys else Window).orderBy(*order)


def with_neighbor(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  take: Mapping[str, str], direction: str = "next",
                  time_col: str | None = None,
                  bucket_width: int | Sequence[int] | None = DEFAULT_BUCKET_US,
                  copies: str = "expand") -> DataFrame:
    """Add columns holding values of the next (or previous) row of the same entity.

    ``keys`` identify the entity, ``order`` names the columns that sort its
    rows (ascending, NULLs first), and ``take`` maps each new column to the
    source column read from the neighbouring row.  The entity's last row
    (first row for ``direction='prev'``) gets NULLs.  Rows equal in all order
    columns are interchangeable: they keep their multiplicity and one of them
    is the neighbour of another.

    ``time_col`` (default: the first order column) must be the leading order
    column; it is cut into buckets of ``bucket_width``.  A sequence of widths,
    each a multiple of the previous one, adds levels: the bucket edges of one
    level are linked through the buckets of the next, so very dense sequences
    (or a sequence without keys) never meet a large window partition.
    ``bucket_width=None`` falls back to one window partition per entity.

    Exact copies of a row are first collapsed into one row with a count (a
    partial aggregation, so even a group of copies holding a large share of
    the input is combined map-side) and the window only sees distinct rows.
    ``copies='expand'`` restores every copy afterwards: all copies but the
    last (first for 'prev') have an identical copy as neighbour.
    ``copies='drop'`` returns each distinct row once, for callers whose result
    does not depend on copies (a transition between two different states
    never starts at a copy that is followed by another copy).
    ``copies='keep'`` skips the collapse.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    if copies not in ("expand", "drop", "keep"):
        raise ValueError("copies must be 'expand', 'drop' or 'keep'")
    widths = ([] if bucket_width is None else
              [bucket_width] if isinstance(bucket_width, int) else list(bucket_width))
    for fine, coarse in zip(widths, widths[1:]):
        if coarse % fine:
            raise ValueError("each bucket width must be a multiple of the previous one")
    args = (list(keys), list(order), dict(take), direction, time_col or order[0], widths, 0)
    if copies == "keep":
        return _neighbor(df, *args)
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_N))
    linked = _neighbor(counted, *args)
    if copies == "drop":
        return linked.drop(_N)
    return _expand_copies(linked, take, direction)


_N, _CHUNK = "__seq_copies", 100_000


def _expand_copies(df: DataFrame, take: Mapping[str, str], direction: str) -> DataFrame:
    """Turn each row with count n back into n rows; copies neighbour each other.

    Expanded in chunks of at most 100,000 so no array grows with a group.
    """
    n = F.col(_N)
    chunked = df.withColumn("__c", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / _CHUNK).cast("bigint"))))
    size = F.least(F.lit(_CHUNK).cast("bigint"), n - F.col("__c") * _CHUNK)
    rows = (chunked.withColumn("__i", F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
            .withColumn("__i", F.col("__i") + F.col("__c") * _CHUNK))
    # the copy that borders the next distinct row keeps the computed neighbour
    inner_copy = F.col("__i") < n if direction == "next" else F.col("__i") > 1
    return (rows.withColumns({name: F.when(inner_copy, F.col(src)).otherwise(F.col(name))
                              for name, src in take.items()})
            .drop("__c", "__i", _N))


def _neighbor(df: DataFrame, keys: list[str], order: list[str], take: dict[str, str], direction: str,
              time_col: str, widths: list[int], level: int) -> DataFrame:
    shift = F.lead if direction == "next" else F.lag
    if not widths:
        w = _window(keys, _order_exprs(order))
        return df.withColumns({name: shift(F.col(src)).over(w) for name, src in take.items()})

    b, rn, last = f"{_B}{level}", f"{_RN}{level}", f"{_LAST}{level}"
    bucketed = df.withColumn(b, F.floor(F.col(time_col) / F.lit(float(widths[0]))).cast("bigint"))
    w = Window.partitionBy(*keys, b).orderBy(*_order_exprs(order))
    inner = bucketed.withColumns({
        **{name: shift(F.col(src)).over(w) for name, src in take.items()},
        rn: F.row_number().over(w),
        last: F.lead(F.lit(1)).over(w).isNull()})
    first, is_last = F.col(rn) == 1, F.col(last)
    # Rows on the bucket edge facing the neighbour direction need the adjacent bucket.
    facing = is_last if direction == "next" else first
    # The first and last rows of all buckets are few; ordered by (bucket, position),
    # each edge row's neighbour among them is the adjacent bucket's opposite edge.
    # That ordering is again a sequence, linked through the next level's buckets.
    edges = inner.filter(first | is_last)
    linked = _neighbor(edges, keys, [b, rn], take, direction, time_col, widths[1:], level + 1)
    fixed = linked.filter(facing)
    return inner.filter(~facing).unionByName(fixed).drop(b, rn, last)


def state_intervals(df: DataFrame, keys: Sequence[str], time: str, state: str,
                    tiebreak: Sequence[str] = (),
                    bucket_width: int | Sequence[int] | None = DEFAULT_BUCKET_US,
                    copies: str = "expand") -> DataFrame:
    """Extend every event with the entity's next event: ``next_time``, ``next_state``, ``duration``.

    Rows are ordered by (time, state, *tiebreak); the entity's last event gets
    NULLs.  The interval [time, next_time) is the time spent in the state the
    event entered.
    """
    nxt = with_neighbor(df, keys, [time, state, *tiebreak], {"next_time": time, "next_state": state},
                        "next", time_col=time, bucket_width=bucket_width, copies=copies)
    return nxt.withColumn("duration", F.col("next_time") - F.col(time))


def transitions(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                state: str, time: str, src, dst, time_col: str | None = None,
                bucket_width: int | Sequence[int] | None = DEFAULT_BUCKET_US) -> DataFrame:
    """Rows in state ``src`` whose very next row of the entity is in state ``dst``.

    Adds ``next_time`` and ``next_state``.  A row followed by another state,
    or by nothing, is dropped.
    """
    src_set = list(src) if isinstance(src, (list, tuple, set)) else [src]
    dst_set = list(dst) if isinstance(dst, (list, tuple, set)) else [dst]
    # a copy followed by a copy stays in the same state, so copies cannot add transitions
    copies = "drop" if not set(src_set) & set(dst_set) else "expand"
    nxt = with_neighbor(df, keys, order, {"next_time": time, "next_state": state},
                        "next", time_col=time_col or time, bucket_width=bucket_width, copies=copies)
    return nxt.filter(F.col(state).isin(*src_set) & F.col("next_state").isin(*dst_set))


def event_gaps(df: DataFrame, keys: Sequence[str], order: Sequence[str], time: str,
               bucket_width: int | Sequence[int] | None = DEFAULT_BUCKET_US) -> DataFrame:
    """Add ``prev_time`` (previous row of the entity) and ``gap = time - prev_time``."""
    prev = with_neighbor(df, keys, order, {"prev_time": time}, "prev", time_col=time,
                         bucket_width=bucket_width)
    return prev.withColumn("gap", F.col(time) - F.col("prev_time"))


def running_total(df: DataFrame, value: str, order: Sequence[str], name: str,
                  time_col: str | None = None, bucket_width: int = HOUR_US) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows up to and including this one in ``order``.

    A global running sum over the whole input, planned without a single
    partition: sums within (time) buckets come from a window partitioned by
    bucket, and each bucket adds the total of all earlier buckets, taken from
    a small per-bucket aggregate.  Rows equal in all order columns are summed
    as a group (each sees the total including all of them).
    """
    order = list(order)
    time_col = time_col or order[0]
    b = F.floor(F.col(time_col) / F.lit(float(bucket_width))).cast("bigint")
    bucketed = df.withColumn(_B, b)
    # the default frame with an ordering is RANGE UNBOUNDED PRECEDING .. CURRENT ROW,
    # which includes the row's peers
    w = Window.partitionBy(_B).orderBy(*_order_exprs(order))
    inner = bucketed.withColumn("__in", F.sum(value).over(w))
    totals = bucketed.groupBy(_B).agg(F.sum(value).alias("__t"))
    before = totals.select(_B, F.coalesce(F.sum("__t").over(
        Window.orderBy(F.col(_B).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("__before"))
    return (inner.join(before, _B, "left")
            .withColumn(name, F.col("__before") + F.col("__in"))
            .drop(_B, "__in", "__before"))
