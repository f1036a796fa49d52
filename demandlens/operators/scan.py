"""Ordered scans inside a visit that stay parallel when one visit is huge.

A window partitioned by visit puts each visit in one task.  When one automated
visit holds a large share of all rows, that task does most of the work.  These
scans therefore cut every hot visit (one with more than ``hot_rows`` rows) into
time slices (``slice_seconds`` wide) and run a parallel prefix scan; every
other visit is a single slice:

1. each row is placed in its slice; rows are shuffled once, by
   ``(experiment, visit_id, slice)``, so a hot visit is spread over as many
   tasks as it has slices;
2. each slice is summarised (a maximum, or a sum and a minimum) by an
   aggregation that reuses that partitioning;
3. a window over the slice summaries of a visit, a far smaller table, gives
   every slice the carry-in from all earlier slices;
4. the carry-in is joined back by ``(experiment, visit_id, slice)`` and combined
   with a window inside the slice.

Slices follow ``ts``, so slice order then ``(ts, event_id)`` is event order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlens.operators.events import VISIT, in_visit

SLICE = "_slice"
DEFAULT_SLICE_SECONDS = 60
DEFAULT_HOT_ROWS = 1_000_000
ORDER = ("ts", "event_id")


def hot_visits(rows: DataFrame, hot_rows: int) -> DataFrame:
    """Visits with more than ``hot_rows`` rows, as a table small enough to broadcast.

    Row counts per visit are partial-aggregated on every task before the
    shuffle.  The result has at most ``total rows / hot_rows`` entries, which
    is the bound that makes broadcasting it safe.
    """
    counts = rows.groupBy(*VISIT).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > hot_rows).select(*VISIT, F.lit(True).alias("_hot"))


def slice_number(slice_seconds: int) -> Column:
    """The time slice of an event."""
    return F.floor(F.unix_micros("ts") / F.lit(slice_seconds * 1_000_000))


def visit_timeline(tracking: DataFrame, columns: Sequence[str], kinds: Sequence[str] | None = None,
                   slice_seconds: int = DEFAULT_SLICE_SECONDS, extra_filter: Column | None = None,
                   hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Events of visits, one row per event, hash-partitioned by visit and time slice.

    Rows without experiment or visit_id are left out.  ``kinds`` keeps only those
    kinds (an exact ``IN``, pushed to the scan).  Visits with more than
    ``hot_rows`` rows get one slice per ``slice_seconds`` of event time; every
    other visit is slice 0.  Copies of an event are equal rows sharing its
    visit and ``ts``, hence its slice, so they are dropped inside the slice
    partitioning (and, in hot visits, also before the shuffle).
    """
    rows = in_visit(tracking)
    if kinds is not None:
        rows = rows.where(F.col("kind").isin(*kinds))
    if extra_filter is not None:
        rows = rows.where(extra_filter)
    cols = list(dict.fromkeys([*VISIT, "event_id", "ts", *columns]))
    rows = rows.select(*cols)
    hot = F.broadcast(hot_visits(rows, hot_rows))
    rows = rows.join(hot, list(VISIT), "left")
    is_hot = F.coalesce(F.col("_hot"), F.lit(False))
    # Not nullable, so no NULL check is inferred on one side of the join back
    # only; both sides then share one identical shuffle, which runs once.
    time_slice = slice_number(slice_seconds)
    slice_of = F.coalesce(F.when(is_hot, time_slice), F.lit(0).cast("long"))
    rows = rows.select(*cols, slice_of.alias(SLICE), is_hot.alias("_is_hot"))
    # Copies of one event are equal rows, so no partitioning can split a large
    # group of them; only a map-side combine can.  Rows of hot visits (where
    # such a group would be) therefore drop copies before their shuffle; the
    # rest shuffle once.  Both sides are partitioned alike, so the union keeps
    # that partitioning for the windows.
    normal = rows.where(~F.col("_is_hot")).drop("_is_hot").repartition(*VISIT, SLICE)
    heavy = rows.where(F.col("_is_hot")).drop("_is_hot").distinct().repartition(*VISIT, SLICE)
    return normal.unionByName(heavy).distinct()


def in_slice(inclusive: bool, reverse: bool = False) -> Window:
    """The events of a slice up to the current one."""
    end = Window.currentRow if inclusive else -1
    order = [F.col(c).desc() for c in ORDER] if reverse else list(ORDER)
    return (Window.partitionBy(*VISIT, SLICE).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, end))


def earlier_slices(reverse: bool = False) -> Window:
    """The slices of a visit before the current one."""
    order = F.col(SLICE).desc() if reverse else F.col(SLICE)
    return Window.partitionBy(*VISIT).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)


def running_max(timeline: DataFrame, values: Mapping[str, Column], inclusive: bool = True,
                reverse: bool = False) -> DataFrame:
    """Add, per output name, the maximum of its expression over earlier events of the visit.

    With ``inclusive`` the current event counts too; with ``reverse`` the scan
    runs backwards, over later events instead.  NULL values are ignored;
    the result is NULL when no earlier event has a value.  Used with
    ``struct(ts, event_id, ...)`` values this is "the latest earlier event of a
    kind" together with its columns.
    """
    names = list(values)
    tagged = timeline.select("*", *[values[n].alias(f"_v_{n}") for n in names])
    per_slice = tagged.groupBy(*VISIT, SLICE).agg(*[F.max(f"_v_{n}").alias(f"_m_{n}") for n in names])
    carry = per_slice.select(*VISIT, SLICE, *[
        F.max(f"_m_{n}").over(earlier_slices(reverse)).alias(f"_c_{n}") for n in names])
    joined = tagged.join(carry, [*VISIT, SLICE], "inner")
    w = in_slice(inclusive, reverse)
    out = joined.select(*timeline.columns, *[
        F.greatest(F.col(f"_c_{n}"), F.max(f"_v_{n}").over(w)).alias(n) for n in names])
    return out


def clamped_running_sum(timeline: DataFrame, delta: str, out: str, start: int = 1) -> DataFrame:
    """Add ``out``: a running total of ``delta`` in event order that never drops below ``start``.

    It starts at ``start`` and each row sets it to ``max(start, value + delta)``.
    That recursion (Lindley's) has the closed form
    ``start + S - least(0, min(S_1..S_n))`` over the plain prefix sums ``S``, and
    both the sum and the minimum are associative, so the scan splits across
    slices.  A row with ``delta`` 0 reads the value reached before it.
    """
    w_in = in_slice(True)
    local = timeline.withColumn("_s", F.sum(F.col(delta).cast("long")).over(w_in))
    local = local.withColumn("_lm", F.min("_s").over(w_in))
    per_slice = local.groupBy(*VISIT, SLICE).agg(
        F.sum(F.col(delta).cast("long")).alias("_tot"), F.min("_s").alias("_mn"))
    prev = earlier_slices()
    carry = per_slice.withColumn("_s0", F.coalesce(F.sum("_tot").over(prev), F.lit(0).cast("long")))
    carry = carry.withColumn("_m0", F.min(F.col("_s0") + F.col("_mn")).over(prev))
    carry = carry.select(*VISIT, SLICE, "_s0", "_m0")
    joined = local.join(carry, [*VISIT, SLICE], "inner")
    total = F.col("_s0") + F.col("_s")
    lowest = F.least(F.col("_m0"), F.col("_s0") + F.col("_lm"))
    value = F.lit(start).cast("long") + total - F.least(F.lit(0).cast("long"), lowest)
    return joined.select(*timeline.columns, value.alias(out))
