"""Shared steps on the tracking feed: one row per event, and visits.

The feed is delivered at least once, so a redelivered event repeats its row
exactly.  Counting operators keep one row per ``event_id``; the deduplication
runs after the filter and the projection, so the shuffle it needs carries only
the columns the operator uses, and its map side already drops copies inside a
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions import expressions as X

VISIT = ("experiment", "visit_id")


def distinct_events(df: DataFrame) -> DataFrame:
    """One row per event.

    Rows that share ``event_id`` are exact copies, so dropping repeated rows of
    the projected columns keeps one row per event.  That is a hash aggregate
    on the row itself, with a map-side combine, rather than the sort-based
    aggregate that keeping the first value of each string column would need.
    """
    return df.distinct()


def interest_events(tracking: DataFrame, columns: Sequence[str] = ("experiment",),
                    distinct: bool = True) -> DataFrame:
    """Clicks and submissions, one row per event, with ``is_click`` and ``is_submission``.

    The kind filter is a plain ``IN`` on the stored column, so it reaches the
    Parquet scan as a pushed filter.
    """
    cols = list(dict.fromkeys(["event_id", "kind", *columns]))
    rows = tracking.where(X.is_interest("kind")).select(*cols)
    if distinct:
        rows = distinct_events(rows)
    return (rows.withColumn("is_click", X.is_click("kind"))
                .withColumn("is_submission", X.is_submission("kind")))


def in_visit(df: DataFrame) -> DataFrame:
    """Rows that belong to a visit: both ``experiment`` and ``visit_id`` are set."""
    return df.where(F.col("experiment").isNotNull() & F.col("visit_id").isNotNull())


def position() -> F.Column:
    """An event's place in event order: ``(ts, event_id)``."""
    return F.struct(F.col("ts").alias("ts"), F.col("event_id").alias("event_id"))


def position_key() -> F.Column:
    """An event's place in event order as one ``decimal(38,0)`` number.

    ``unix_micros(ts) * 10^20 + event_id`` orders exactly like
    ``(ts, event_id)`` for every ``bigint`` id and every representable time,
    and, unlike a struct, it is a fixed-width aggregation buffer, so ``max``
    and ``min`` over it run as hash aggregates with a map-side combine instead
    of sorting every row.
    """
    micros = F.unix_micros("ts").cast("decimal(38,0)")
    shift = F.lit("100000000000000000000").cast("decimal(38,0)")
    return micros * shift + F.col("event_id").cast("decimal(38,0)")
