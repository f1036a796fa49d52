"""Interest counters: buy clicks, email submissions and their ratio.

The central question of a demand test is how many buy clicks there were and
how many of them led to an email.  All counts here are of events (one per
``event_id``); a double click counts twice.  The plans are a projection and a
pushed kind filter, one shuffle by ``event_id`` to drop redelivered copies, and
a partial plus final aggregate on the few grouping keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions import expressions as X
from demandlens.operators.events import interest_events


def _counts(events: DataFrame, by: Sequence[str]) -> DataFrame:
    return events.groupBy(*by).agg(
        X.count_where(F.col("is_click")).alias("buy_clicks"),
        X.count_where(F.col("is_submission")).alias("email_submissions"))


def interest_counts(tracking: DataFrame, by: Sequence[str] = (), distinct: bool = True) -> DataFrame:
    """Buy clicks and email submissions, overall (one row, even on no input) or per key."""
    events = interest_events(tracking, by, distinct=distinct)
    return _counts(events, by)


def conversion_rate(tracking: DataFrame, by: Sequence[str] = ("experiment",),
                    distinct: bool = True) -> DataFrame:
    """Clicks, submissions and submissions per click, per key.

    Every key value present in the input gets a row, also one with only other
    kinds of events.  The rate is NULL without clicks and can exceed 1.

    One pass: rows that are not interest events keep no id, so the first
    aggregate folds them into one group per key and task, while clicks and
    submissions keep one group per event (dropping copies).  The second
    aggregate runs on the few keys.
    """
    by = list(by)
    interest = X.is_interest("kind")
    rows = tracking.select(*by, F.when(interest, F.col("event_id")).alias("_eid"),
                           F.when(interest, F.col("kind")).alias("_kind"))
    if distinct:
        rows = rows.distinct()
    counted = rows.groupBy(*by).agg(
        X.count_where(X.is_click("_kind")).alias("buy_clicks"),
        X.count_where(X.is_submission("_kind")).alias("email_submissions"))
    return counted.select(*by, "buy_clicks", "email_submissions",
                          X.rate("email_submissions", "buy_clicks").alias("conversion_rate"))


def experiment_ranking(tracking: DataFrame) -> DataFrame:
    """Experiments with a click ranked by conversion rate; equal rates share a rank.

    The ranking window runs over the aggregated rows, one per experiment.
    """
    counted = (interest_counts(tracking, ["experiment"])
               .where(F.col("experiment").isNotNull() & (F.col("buy_clicks") > 0))
               .withColumn("conversion_rate", X.rate("email_submissions", "buy_clicks")))
    w = Window.orderBy(F.col("conversion_rate").desc())
    return counted.select("experiment", "buy_clicks", "email_submissions", "conversion_rate",
                          F.rank().over(w).cast("int").alias("rank"))


def daily_interest(tracking: DataFrame) -> DataFrame:
    """Clicks and submissions per UTC day of ``ts`` and experiment; late rows count on their own day."""
    events = interest_events(tracking, ["experiment", "ts"])
    return _counts(events.withColumn("day", F.to_date("ts")), ["day", "experiment"])


def cumulative_interest(tracking: DataFrame) -> DataFrame:
    """Running totals per experiment over the days it has interest, with the running rate."""
    daily = daily_interest(tracking).where(F.col("experiment").isNotNull())
    w = Window.partitionBy("experiment").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select("experiment", "day",
                       F.sum("buy_clicks").over(w).alias("cum_buy_clicks"),
                       F.sum("email_submissions").over(w).alias("cum_email_submissions"))
    return cum.withColumn("cum_conversion_rate", X.rate("cum_email_submissions", "cum_buy_clicks"))


def hourly_interest_series(tracking: DataFrame) -> DataFrame:
    """A gap-free hourly series per experiment from its first to its last interest hour.

    Each hour with interest is followed by the zero hours up to the next hour
    with interest of its experiment (found with ``lead``), so the series needs
    no join and the generated rows are bounded by the time span.
    """
    events = interest_events(tracking, ["experiment", "ts"]).where(F.col("experiment").isNotNull())
    hourly = _counts(events.withColumn("hour", F.date_trunc("hour", "ts")), ["experiment", "hour"])
    w = Window.partitionBy("experiment").orderBy("hour")
    one_hour = F.expr("INTERVAL 1 HOUR")
    nxt = F.lead("hour").over(w)
    last = F.coalesce(nxt - one_hour, F.col("hour"))
    spans = hourly.select("experiment", "hour", "buy_clicks", "email_submissions",
                          F.sequence(F.col("hour"), last, one_hour).alias("_hours"))
    filled = spans.select("experiment", "buy_clicks", "email_submissions",
                          F.posexplode("_hours").alias("_i", "_hour"))
    first = F.col("_i") == 0
    return filled.select("experiment", F.col("_hour").alias("hour"),
                         F.when(first, F.col("buy_clicks")).otherwise(F.lit(0)).alias("buy_clicks"),
                         F.when(first, F.col("email_submissions")).otherwise(F.lit(0)).alias("email_submissions"))


def top_products_by_clicks(tracking: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most-clicked products per experiment; ties by product_id in byte order."""
    clicks = (interest_events(tracking, ["experiment", "product_id"])
              .where(F.col("is_click") & F.col("experiment").isNotNull() & F.col("product_id").isNotNull()))
    counted = clicks.groupBy("experiment", "product_id").agg(F.count(F.lit(1)).alias("buy_clicks"))
    w = Window.partitionBy("experiment").orderBy(F.col("buy_clicks").desc(), F.col("product_id").asc())
    ranked = counted.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("experiment", "rank", "product_id", "buy_clicks")


def remapped_product_interest(tracking: DataFrame, lookup: DataFrame) -> DataFrame:
    """Buy clicks per experiment and current product, legacy codes renamed once through ``lookup``."""
    from demandlens.operators.ingest import remap_with_fallback
    clicks = interest_events(tracking, ["experiment", "product_id"]).where(F.col("is_click"))
    mapped = remap_with_fallback(clicks, "product_id", lookup, out="current_product")
    return (mapped.groupBy("experiment", F.col("current_product").alias("product_id"))
            .agg(F.count(F.lit(1)).alias("buy_clicks")))


# Expected results as SQL (DuckDB, over views named after the feeds): what the
# queries above return; the tests compare the operators with them.

INTEREST_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, kind FROM tracking)
SELECT count(*) FILTER (WHERE kind = 'buy_click') AS buy_clicks,
       count(*) FILTER (WHERE kind = 'email_submission') AS email_submissions
FROM ev
"""

CONVERSION_RATE_SQL = """
WITH ev AS (SELECT DISTINCT event_id, experiment, kind FROM tracking),
c AS (
  SELECT experiment,
         count(*) FILTER (WHERE kind = 'buy_click') AS buy_clicks,
         count(*) FILTER (WHERE kind = 'email_submission') AS email_submissions
  FROM ev GROUP BY experiment)
SELECT experiment, buy_clicks, email_submissions,
       CASE WHEN buy_clicks = 0 THEN NULL ELSE email_submissions::DOUBLE / buy_clicks END AS conversion_rate
FROM c
"""

EXPERIMENT_RANKING_SQL = """
WITH ev AS (SELECT DISTINCT event_id, experiment, kind FROM tracking),
c AS (
  SELECT experiment,
         count(*) FILTER (WHERE kind = 'buy_click') AS buy_clicks,
         count(*) FILTER (WHERE kind = 'email_submission') AS email_submissions
  FROM ev WHERE experiment IS NOT NULL GROUP BY experiment),
r AS (SELECT *, email_submissions::DOUBLE / buy_clicks AS conversion_rate FROM c WHERE buy_clicks > 0)
SELECT experiment, buy_clicks, email_submissions, conversion_rate,
       (SELECT count(*) FROM r r2 WHERE r2.conversion_rate > r.conversion_rate)::INTEGER + 1 AS rank
FROM r
"""

DAILY_INTEREST_SQL = """
WITH ev AS (SELECT DISTINCT event_id, experiment, kind, ts FROM tracking
            WHERE kind IN ('buy_click', 'email_submission'))
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, experiment,
       count(*) FILTER (WHERE kind = 'buy_click') AS buy_clicks,
       count(*) FILTER (WHERE kind = 'email_submission') AS email_submissions
FROM ev GROUP BY ALL
"""

CUMULATIVE_INTEREST_SQL = """
WITH ev AS (SELECT DISTINCT event_id, experiment, kind, ts FROM tracking
            WHERE kind IN ('buy_click', 'email_submission') AND experiment IS NOT NULL),
days AS (SELECT DISTINCT experiment, CAST(timezone('UTC', ts) AS DATE) AS day FROM ev),
c AS (
  SELECT d.experiment, d.day,
         (SELECT count(*) FROM ev WHERE ev.experiment = d.experiment AND ev.kind = 'buy_click'
            AND CAST(timezone('UTC', ev.ts) AS DATE) <= d.day) AS cum_buy_clicks,
         (SELECT count(*) FROM ev WHERE ev.experiment = d.experiment AND ev.kind = 'email_submission'
            AND CAST(timezone('UTC', ev.ts) AS DATE) <= d.day) AS cum_email_submissions
  FROM days d)
SELECT experiment, day, cum_buy_clicks, cum_email_submissions,
       CASE WHEN cum_buy_clicks = 0 THEN NULL ELSE cum_email_submissions::DOUBLE / cum_buy_clicks END
         AS cum_conversion_rate
FROM c
"""

HOURLY_INTEREST_SERIES_SQL = """
WITH ev AS (SELECT DISTINCT event_id, experiment, kind, date_trunc('hour', timezone('UTC', ts)) AS hour
            FROM tracking WHERE kind IN ('buy_click', 'email_submission') AND experiment IS NOT NULL),
b AS (SELECT experiment, min(hour) AS lo, max(hour) AS hi FROM ev GROUP BY experiment),
g AS (SELECT experiment, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour FROM b)
SELECT g.experiment, timezone('UTC', g.hour) AS hour,
       count(ev.event_id) FILTER (WHERE ev.kind = 'buy_click') AS buy_clicks,
       count(ev.event_id) FILTER (WHERE ev.kind = 'email_submission') AS email_submissions
FROM g LEFT JOIN ev ON ev.experiment = g.experiment AND ev.hour = g.hour
GROUP BY g.experiment, g.hour
"""

TOP_PRODUCTS_BY_CLICKS_SQL = """
WITH ev AS (SELECT DISTINCT event_id, experiment, product_id FROM tracking
            WHERE kind = 'buy_click' AND experiment IS NOT NULL AND product_id IS NOT NULL),
c AS (SELECT experiment, product_id, count(*) AS buy_clicks FROM ev GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY experiment ORDER BY buy_clicks DESC, product_id) AS rank FROM c)
SELECT experiment, rank::INTEGER AS rank, product_id, buy_clicks FROM r WHERE rank <= 10
"""

REMAPPED_PRODUCT_INTEREST_SQL = """
WITH ev AS (SELECT DISTINCT event_id, experiment, product_id FROM tracking WHERE kind = 'buy_click')
SELECT ev.experiment,
       CASE WHEN l.to_value IS NOT NULL AND l.to_value <> '' THEN l.to_value ELSE ev.product_id END AS product_id,
       count(*) AS buy_clicks
FROM ev LEFT JOIN lookup l ON l.from_value = ev.product_id
GROUP BY ALL
"""
