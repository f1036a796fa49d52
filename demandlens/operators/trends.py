"""How demand and conversion develop: signup times, a running conversion check, demand shifts.

Each report reduces the feed to one row per visit with aggregates that combine
map-side, then to counts per experiment and day or second.  What follows works on
those counts, whose number is bounded by the length of the test, not by its visits.
"""

from __future__ import annotations

from math import lgamma, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions import expressions as X
from demandlens.operators.events import VISIT, in_visit, position_key


def _clicked_visits(tracking: DataFrame) -> DataFrame:
    """Per visit with a click: time and position of its first click, position of its last submission."""
    rows = in_visit(tracking.where(X.is_interest("kind"))).select(*VISIT, "ts", "kind", position_key().alias("_pos"))
    click, submission = X.is_click("kind"), X.is_submission("kind")
    return rows.groupBy(*VISIT).agg(
        F.min(F.when(click, F.col("ts"))).alias("click_ts"), F.min(F.when(click, F.col("_pos"))).alias("first_click"),
        F.max(F.when(submission, F.col("_pos"))).alias("last_submission")).where("first_click is not null")


def signup_time_curve(tracking: DataFrame) -> DataFrame:
    """How long after their first click visits still sign up (a Kaplan-Meier estimate).

    A visit without a signup counts as open for as long as it was watched, not as lost.
    Returns per experiment and second at which a visit signed up: the visits still
    ``at_risk`` then, the ``signups``, and ``open_share``, the estimated share of visits
    that have not signed up by then.
    """
    visits = _clicked_visits(tracking)
    submissions = in_visit(tracking.where(X.is_submission("kind"))).select(*VISIT, "ts", position_key().alias("_pos"))
    # Only visits that have a submission after their first click are joined.
    signed = visits.where("last_submission > first_click").join(submissions, list(VISIT)).where(
        "_pos > first_click").groupBy(*VISIT, "click_ts").agg(F.min("ts").alias("until"))
    end = tracking.agg(F.max("ts")).scalar()
    still_open = visits.where("last_submission is null or last_submission < first_click").select(
        "experiment", "click_ts", end.alias("until"), F.lit(0).alias("signed"))
    waits = signed.select("experiment", "click_ts", "until", F.lit(1).alias("signed")).unionAll(still_open)
    seconds = F.expr("(unix_micros(until) - unix_micros(click_ts)) div 1000000")
    counted = waits.groupBy("experiment", seconds.alias("elapsed_seconds")).agg(
        F.count(F.lit(1)).alias("_visits"), F.sum("signed").alias("signups"))
    by_wait = Window.partitionBy("experiment").orderBy("elapsed_seconds")
    longest_first = Window.partitionBy("experiment").orderBy(F.desc("elapsed_seconds"))
    rows = counted.withColumn("at_risk", F.sum("_visits").over(longest_first)).where("signups > 0")
    share = F.exp(F.sum(F.log(1 - F.col("signups") / F.col("at_risk"))).over(by_wait))
    return rows.select("experiment", "elapsed_seconds", "at_risk", "signups",
                       F.when(F.col("signups") == F.col("at_risk"), 0.0).otherwise(share).alias("open_share"))


def rate_bounds(visits: np.ndarray, converted: np.ndarray, level: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """The conversion rates that a running count doesn't rule out, whenever it is looked at.

    A rate ``p`` stays possible while ``(n + 1) * C(n, k) * p^k * (1 - p)^(n - k)`` is at
    least ``level``.  That is the inverse of a bet against ``p``, which grows to
    ``1 / level`` with a chance of at most ``level`` if ``p`` is true.
    """
    n, k = visits.astype(float), converted.astype(float)
    ways = np.array([lgamma(a + 2) - lgamma(b + 1) - lgamma(a - b + 1) for a, b in zip(n, k)]) - log(level)

    def possible(p: np.ndarray) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            logs = np.where(k > 0, k * np.log(p), 0) + np.where(n > k, (n - k) * np.log1p(-p), 0)
        return ways + logs >= 0

    bounds = []
    for outer in (0.0, 1.0):
        inside, outside = k / n, np.full(n.size, outer)
        for _ in range(100):
            middle = (inside + outside) / 2
            inner = possible(middle)
            inside, outside = np.where(inner, middle, inside), np.where(inner, outside, middle)
        bounds.append(inside)
    return np.where(k == 0, 0.0, bounds[0]), np.where(k == n, 1.0, bounds[1])


def conversion_monitor(tracking: DataFrame, level: float = 0.05) -> DataFrame:
    """Each experiment's conversion up to each day, with bounds that allow looking every day.

    A visit counts on the day of its first click and has converted if a submission
    follows it.  The true rate lies outside the bounds on any day at all with a chance
    of at most ``level``, so a test can stop as soon as they are narrow enough.
    """
    daily = _clicked_visits(tracking).groupBy("experiment", F.to_date("click_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), X.count_where(F.col("last_submission") > F.col("first_click")).alias("_k"))
    until = Window.partitionBy("experiment").orderBy("day")
    totals = daily.select("experiment", "day", F.sum("_n").over(until).alias("clicked_visits"),
                          F.sum("_k").over(until).alias("converted_visits"))

    def bounded(visits: pd.Series, converted: pd.Series) -> pd.DataFrame:
        low, high = rate_bounds(visits.to_numpy(), converted.to_numpy(), level)
        return pd.DataFrame({"low": low, "high": high})

    bounds = F.pandas_udf(bounded, "low double, high double")("clicked_visits", "converted_visits")
    return totals.withColumn("_b", bounds).select(
        "experiment", "day", "clicked_visits", "converted_visits",
        X.rate("converted_visits", "clicked_visits").alias("conversion_rate"),
        F.col("_b.low").alias("rate_low"), F.col("_b.high").alias("rate_high"))


def level_periods(counts: np.ndarray, cost: float) -> list[tuple[int, int]]:
    """The likeliest division of a series of counts into periods of a steady level.

    Every period after the first costs ``cost`` in log-likelihood.  Returns the first
    and last place of each.
    """
    total = np.concatenate(([0.0], np.cumsum(counts)))
    best, begins = np.full(len(total), -np.inf), [0] * len(total)
    best[0] = cost
    for end in range(1, len(total)):
        held = total[end] - total[:end]
        gain = held * np.log(np.maximum(held, 1) / (end - np.arange(end)))
        score = best[:end] + gain - cost
        begins[end] = int(score.argmax())
        best[end] = score[begins[end]]
    periods, end = [], len(counts)
    while end:
        periods.append((begins[end], end - 1))
        end = begins[end]
    return periods[::-1]


def demand_shifts(tracking: DataFrame, cost: float = 10.0) -> DataFrame:
    """The periods in which an experiment's daily number of clicking visits kept its level.

    A visit counts on the day of its first click.  The last day of the feed is left out,
    as it may be incomplete.  A higher ``cost`` finds fewer shifts.
    """
    daily = _clicked_visits(tracking).groupBy("experiment", F.to_date("click_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"))
    complete = daily.where(F.col("day") < tracking.agg(F.to_date(F.max("ts"))).scalar())
    series = complete.withColumn("_end", tracking.agg(F.date_sub(F.to_date(F.max("ts")), 1)).scalar())

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        first, last = days["day"].min(), days["_end"].iloc[0]
        counts = np.zeros((last - first).days + 1)
        counts[[(d - first).days for d in days["day"]]] = days["visits"]
        return pd.DataFrame([
            (days["experiment"].iloc[0], first + pd.Timedelta(days=a), first + pd.Timedelta(days=b),
             int(counts[a:b + 1].sum()), counts[a:b + 1].mean()) for a, b in level_periods(counts, cost)],
            columns=["experiment", "first_day", "last_day", "clicked_visits", "visits_per_day"])

    return series.groupBy("experiment").applyInPandas(
        divide, "experiment string, first_day date, last_day date, clicked_visits long, visits_per_day double")


# Expected result as SQL (DuckDB, over views named after the feeds); the tests compare with it.

SIGNUP_TIME_CURVE_SQL = """
WITH ev AS (SELECT DISTINCT event_id, ts, experiment, visit_id, kind FROM tracking
            WHERE experiment IS NOT NULL AND visit_id IS NOT NULL AND kind IN ('buy_click', 'email_submission')),
c AS (SELECT experiment, visit_id, min((ts, event_id)) AS click FROM ev WHERE kind = 'buy_click' GROUP BY ALL),
s AS (SELECT c.experiment, c.visit_id, min(ev.ts) AS signup FROM c JOIN ev
        ON ev.experiment = c.experiment AND ev.visit_id = c.visit_id AND ev.kind = 'email_submission'
       AND (ev.ts, ev.event_id) > c.click GROUP BY ALL),
w AS (SELECT c.experiment, s.signup IS NOT NULL AS signed,
             (epoch_us(coalesce(s.signup, (SELECT max(ts) FROM tracking))) - epoch_us(c.click[1])) // 1000000 AS wait
      FROM c LEFT JOIN s ON s.experiment = c.experiment AND s.visit_id = c.visit_id),
n AS (SELECT experiment, wait, count(*) AS visits, count(*) FILTER (WHERE signed) AS signups FROM w GROUP BY ALL),
r AS (SELECT *, sum(visits) OVER (PARTITION BY experiment ORDER BY wait DESC) AS at_risk FROM n)
SELECT experiment, wait AS elapsed_seconds, at_risk::BIGINT AS at_risk, signups,
       product(1 - signups / at_risk) OVER (PARTITION BY experiment ORDER BY wait) AS open_share
FROM r WHERE signups > 0
"""
