"""Demand over any period from stored daily summaries.

A summary has an experiment's counts of one UTC day and a sketch of the visitors who
clicked.  Sketches can be merged, so a report over any period reads one small row per
experiment and day instead of the events.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.functions import expressions as X
from demandlens.operators.events import interest_events
from demandlens.operators.sketches import DEFAULT_LG_K
from demandlens.session import ensure_utc, scratch_path
from demandlens.sources import versions
from demandlens.sources.tables import read_table

DAY = "day"
SUMMARY = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("buy_clicks", T.LongType()),
    T.StructField("email_submissions", T.LongType()),
    T.StructField("visitors", T.BinaryType()),
    T.StructField(DAY, T.DateType()),
])


def summarise(tracking: DataFrame, visits: DataFrame) -> DataFrame:
    """Per experiment and UTC day: clicks, submissions and a sketch of the clicking visitors.

    Rows without an experiment are left out.  A visit is looked up once a day, however
    often it clicks; those without a row in ``visits`` count for no visitor.
    """
    events = interest_events(tracking.where("experiment is not null"), ["experiment", "ts", "visit_id"])
    by_visit = events.groupBy("experiment", F.to_date("ts").alias(DAY), "visit_id").agg(
        X.count_where(F.col("is_click")).alias("_clicks"), X.count_where(F.col("is_submission")).alias("_submissions"))
    known = by_visit.join(visits.select("visit_id", "visitor_id"), "visit_id", "left")
    visitor = F.when(F.col("_clicks") > 0, F.col("visitor_id"))
    return known.groupBy("experiment", DAY).agg(
        F.sum("_clicks").alias("buy_clicks"), F.sum("_submissions").alias("email_submissions"),
        F.hll_sketch_agg(visitor, DEFAULT_LG_K).alias("visitors")).select(SUMMARY.fieldNames())


def store_summaries(spark: SparkSession, path: str, tracking: DataFrame, visits: DataFrame,
                    days: Collection[date] | None = None) -> None:
    """Write the summaries of all days, or renew those of ``days`` and leave the others.

    After late events, name their days: of a ``tracking`` table that is stored by day,
    only those are read.
    """
    if days is not None:
        wanted = F.lit(False)
        for day in days:
            wanted |= (F.col("ts") >= F.lit(day)) & (F.col("ts") < F.date_add(F.lit(day), 1))
        tracking = tracking.where(wanted)
    versions.write(summarise(tracking, visits).repartition(DAY), path, DAY,
                   None if days is None else {f"{DAY}={day}" for day in days})


def rolling_demand(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """Each experiment's demand over the ``days`` days up to each day, from its summaries alone.

    Every day from an experiment's first click or submission to its last has a row.
    ``clicked_visitors`` is an estimate, as sketches are merged, not added.
    """
    stored = versions.read(spark, path, SUMMARY)
    span = stored.groupBy("experiment").agg(F.min(DAY).alias("_first"), F.max(DAY).alias("_last"))
    all_days = span.select("experiment", F.explode(F.sequence("_first", "_last")).alias(DAY))
    # A summary counts for its own day and those after it.
    covered = stored.select("experiment", F.explode(F.sequence(DAY, F.date_add(DAY, days - 1))).alias(DAY),
                            "buy_clicks", "email_submissions", "visitors")
    totals = all_days.join(covered, ["experiment", DAY], "left").groupBy("experiment", DAY).agg(
        F.coalesce(F.sum("buy_clicks"), F.lit(0)).alias("buy_clicks"),
        F.coalesce(F.sum("email_submissions"), F.lit(0)).alias("email_submissions"),
        F.hll_union_agg("visitors").alias("_visitors"))
    return totals.select("experiment", DAY, "buy_clicks", "email_submissions",
                         X.rate("email_submissions", "buy_clicks").alias("conversion_rate"),
                         F.coalesce(F.hll_sketch_estimate("_visitors"), F.lit(0)).cast("long").alias("clicked_visitors"))


def rolling_demand_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the daily summaries of the tracking feed and report the trailing weeks from them."""
    ensure_utc(spark)
    path = scratch_path(spark, "summaries")
    store_summaries(spark, path, read_table(spark, tables_dir, "tracking"), read_table(spark, tables_dir, "visits"))
    return rolling_demand(spark, path)


# Expected result as SQL (DuckDB, over views named after the feeds), with the exact number
# of visitors; the tests compare with it.

ROLLING_DEMAND_SQL = """
WITH e AS (SELECT DISTINCT event_id, experiment, timezone('UTC', ts)::DATE AS day, kind, visit_id FROM tracking
           WHERE experiment IS NOT NULL AND kind IN ('buy_click', 'email_submission')),
d AS (SELECT experiment, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM e GROUP BY experiment)
SELECT d.experiment, d.day, count(*) FILTER (WHERE kind = 'buy_click') AS buy_clicks,
       count(*) FILTER (WHERE kind = 'email_submission') AS email_submissions,
       count(*) FILTER (WHERE kind = 'email_submission') / nullif(count(*) FILTER (WHERE kind = 'buy_click'), 0) AS conversion_rate,
       count(DISTINCT visitor_id) FILTER (WHERE kind = 'buy_click') AS clicked_visitors
FROM d LEFT JOIN e ON e.experiment = d.experiment AND e.day BETWEEN d.day - 6 AND d.day
LEFT JOIN visits v ON v.visit_id = e.visit_id
GROUP BY d.experiment, d.day
"""
