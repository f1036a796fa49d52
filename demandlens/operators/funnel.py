"""The visit funnel: browsing, then sold out after a click, then subscribed.

A visit is one mount of the product page, ``(experiment, visit_id)``.  Event
order inside a visit is ``(ts, event_id)``.  Per-visit results that only need
each visit's latest click and submission are aggregates (partial aggregation
absorbs a hot visit).  Results that need the order of events, such as
attribution, replay and the stepper quantity, use the sliced scans of
:mod:`demandlens.operators.scan`, which stay parallel inside one huge visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions import expressions as X
from demandlens.operators import scan
from demandlens.operators.events import VISIT, distinct_events, in_visit, position, position_key


def _latest_positions(tracking: DataFrame) -> DataFrame:
    """Per visit, the position of its latest click and latest submission.

    ``max`` is idempotent, so redelivered copies need no deduplication here.
    """
    rows = in_visit(tracking).select(*VISIT, "kind", position_key().alias("_pos"))
    return rows.groupBy(*VISIT).agg(
        F.max(F.when(X.is_click("kind"), F.col("_pos"))).alias("last_click"),
        F.max(F.when(X.is_submission("kind"), F.col("_pos"))).alias("last_submission"),
        F.min(F.when(X.is_click("kind"), F.col("_pos"))).alias("first_click"))


def visit_stage(tracking: DataFrame) -> DataFrame:
    """Each visit's final stage; every visit with any event gets a row."""
    pos = _latest_positions(tracking)
    return pos.select(*VISIT, X.visit_stage("last_click", "last_submission").alias("stage"))


def visit_stage_summary(tracking: DataFrame) -> DataFrame:
    """Number of visits per experiment and final stage."""
    return (visit_stage(tracking).groupBy("experiment", "stage")
            .agg(F.count(F.lit(1)).alias("visits")))


def visit_conversion_rate(tracking: DataFrame) -> DataFrame:
    """Share of clicking visits that left an email after their first click.

    Unlike the event rate it never exceeds 1.
    """
    pos = _latest_positions(tracking)
    converted = F.col("first_click").isNotNull() & (F.col("last_submission") > F.col("first_click"))
    per_exp = pos.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("visits"),
        X.count_where(F.col("last_click").isNotNull()).alias("clicked_visits"),
        X.count_where(converted).alias("converted_visits"))
    return per_exp.withColumn("visit_conversion_rate", X.rate("converted_visits", "clicked_visits"))


def experiment_significance(tracking: DataFrame, z: float = 1.96) -> DataFrame:
    """Whether an experiment's visits convert differently from those of all others.

    Gives each experiment's share of clicking visits that left an email after their
    first click, its Wilson score interval, and the two-proportion z score against
    all other experiments together (null if that is undefined).
    """
    counts = visit_conversion_rate(tracking).where("clicked_visits > 0").select("clicked_visits", "converted_visits",
                                                                              "experiment")
    total = lambda column: counts.agg(F.sum(column)).scalar()
    n, k = F.col("clicked_visits").cast("double"), F.col("converted_visits").cast("double")
    rows = counts.withColumn("_n", total("clicked_visits").cast("double")).withColumn(
        "_k", total("converted_visits").cast("double"))
    p, others, pooled = k / n, F.col("_n") - n, F.col("_k") / F.col("_n")
    middle, spread = p + z * z / (2 * n), z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    score = F.try_divide(p - F.try_divide(F.col("_k") - k, others),
                         F.sqrt(pooled * (1 - pooled) * (1 / n + F.try_divide(F.lit(1.0), others))))
    return rows.select(
        "experiment", "clicked_visits", "converted_visits", p.alias("conversion_rate"),
        F.when(k == 0, 0.0).otherwise((middle - spread) / (1 + z * z / n)).alias("rate_low"),
        F.when(k == n, 1.0).otherwise((middle + spread) / (1 + z * z / n)).alias("rate_high"),
        score.alias("z_score"))


def _attributed(tracking: DataFrame, slice_seconds: int, hot_rows: int) -> DataFrame:
    """Clicks and submissions of visits, each with the latest click at or before it."""
    timeline = scan.visit_timeline(tracking, ["kind", "product_id"], kinds=X.INTEREST_KINDS,
                                   slice_seconds=slice_seconds, hot_rows=hot_rows)
    click = F.when(X.is_click("kind"), F.struct(
        F.col("ts").alias("ts"), F.col("event_id").alias("event_id"), F.col("product_id").alias("product_id")))
    return scan.running_max(timeline, {"_click": click}, inclusive=True)


def attribute_signups(tracking: DataFrame, slice_seconds: int = scan.DEFAULT_SLICE_SECONDS,
        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Give each submission in a visit the latest earlier click of that visit (as-of join).

    ``click_id`` and ``product_id`` are NULL when the visit had no click before it.
    """
    rows = _attributed(tracking, slice_seconds, hot_rows).where(X.is_submission("kind"))
    return rows.select("event_id", "experiment", "visit_id", "ts",
                       F.col("_click.event_id").alias("click_id"),
                       F.col("_click.product_id").alias("product_id"))


def unconverted_clicks(tracking: DataFrame, slice_seconds: int = scan.DEFAULT_SLICE_SECONDS,
        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Clicks in a visit that no submission is attributed to.

    A click is converted exactly when the next click-or-submission after it in
    its visit is a submission.  So this is one backward scan for the earliest
    later interest event, with no join back to the submissions.
    """
    timeline = scan.visit_timeline(tracking, ["kind", "product_id"], kinds=X.INTEREST_KINDS,
                                   slice_seconds=slice_seconds, hot_rows=hot_rows)
    # The maximum of negated positions is the earliest later event (with its
    # kind and product).
    later = F.struct(F.negative(F.unix_micros("ts")).alias("t"), F.negative(F.col("event_id")).alias("e"),
                     F.col("kind").alias("kind"), F.col("product_id").alias("product_id"))
    rows = scan.running_max(timeline, {"_next": later}, inclusive=False, reverse=True)
    unconverted = X.is_click("kind") & ~F.coalesce(X.is_submission(F.col("_next.kind")), F.lit(False))
    return rows.where(unconverted).select("event_id", "experiment", "visit_id", "ts", "product_id")


def signup_delay(tracking: DataFrame, slice_seconds: int = scan.DEFAULT_SLICE_SECONDS,
        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Seconds from the attributed click to each attributed submission, with fractions."""
    return _delays(tracking, slice_seconds, hot_rows).select("event_id", "experiment", "click_id", "delay_seconds")


def _delays(tracking: DataFrame, slice_seconds: int, hot_rows: int, with_email: bool = False) -> DataFrame:
    """Attributed submissions with their click and delay (and address, when asked for)."""
    columns = ["kind", "product_id", "email"] if with_email else ["kind", "product_id"]
    timeline = scan.visit_timeline(tracking, columns, kinds=X.INTEREST_KINDS,
                                   slice_seconds=slice_seconds, hot_rows=hot_rows)
    click = F.when(X.is_click("kind"), F.struct(
        F.col("ts").alias("ts"), F.col("event_id").alias("event_id"), F.col("product_id").alias("product_id")))
    rows = scan.running_max(timeline, {"_click": click}, inclusive=True)
    rows = rows.where(X.is_submission("kind") & F.col("_click").isNotNull())
    delay = (F.unix_micros("ts") - F.unix_micros(F.col("_click.ts"))) / F.lit(1_000_000.0)
    email = F.col("email") if with_email else F.lit(None).cast("string")
    return rows.select("event_id", "experiment", "visit_id", "ts", email.alias("email"),
                       F.col("_click.event_id").alias("click_id"),
                       F.col("_click.product_id").alias("product_id"),
                       delay.alias("delay_seconds"))


def signup_delay_percentiles(tracking: DataFrame, accuracy: int = 10_000,
                             slice_seconds: int = scan.DEFAULT_SLICE_SECONDS,
        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the click-to-signup delay per experiment.

    ``percentile_approx`` keeps a bounded quantile summary per group and task
    and returns actual delays; its rank error is at most ``1 / accuracy``.
    """
    delays = _delays(tracking, slice_seconds, hot_rows)
    q = F.percentile_approx("delay_seconds", [0.5, 0.9, 0.99], accuracy)
    out = delays.groupBy("experiment").agg(F.count(F.lit(1)).alias("attributed"), q.alias("_q"))
    return out.select("experiment", "attributed", F.col("_q")[0].alias("p50"),
                      F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def waitlist_by_product(tracking: DataFrame, slice_seconds: int = scan.DEFAULT_SLICE_SECONDS,
        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per product, the addresses whose submission follows a click on it."""
    rows = _delays(tracking, slice_seconds, hot_rows, with_email=True).where(
        F.col("email").isNotNull() & F.col("product_id").isNotNull())
    return rows.groupBy("product_id", "email").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("submissions"))


def conversion_rate_by_product(tracking: DataFrame, slice_seconds: int = scan.DEFAULT_SLICE_SECONDS,
        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Per clicked product: clicks in visits, submissions attributed to them, and the ratio."""
    rows = _attributed(tracking, slice_seconds, hot_rows)
    keyed = rows.select(
        F.when(X.is_click("kind"), F.col("product_id")).otherwise(F.col("_click.product_id")).alias("product_id"),
        X.is_click("kind").alias("is_click"),
        (X.is_submission("kind") & F.col("_click").isNotNull()).alias("is_attributed"))
    keyed = keyed.where(F.col("is_click") | F.col("is_attributed"))
    out = keyed.groupBy("product_id").agg(
        X.count_where(F.col("is_click")).alias("buy_clicks"),
        X.count_where(F.col("is_attributed")).alias("email_submissions"))
    return out.withColumn("conversion_rate", X.rate("email_submissions", "buy_clicks"))


def visit_stage_history(tracking: DataFrame, slice_seconds: int = scan.DEFAULT_SLICE_SECONDS,
        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """The stage of a visit right after each of its clicks and submissions."""
    timeline = scan.visit_timeline(tracking, ["kind"], kinds=X.INTEREST_KINDS, slice_seconds=slice_seconds, hot_rows=hot_rows)
    rows = scan.running_max(timeline, {
        "_c": F.when(X.is_click("kind"), position()),
        "_s": F.when(X.is_submission("kind"), position()),
    }, inclusive=True)
    return rows.select("event_id", "experiment", "visit_id", "ts", X.visit_stage("_c", "_s").alias("stage"))


def double_click_report(tracking: DataFrame, window_ms: int = 1000,
                        slice_seconds: int = scan.DEFAULT_SLICE_SECONDS,
        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Clicks that follow the previous click of their visit within ``window_ms``."""
    # Only clicks enter, so the kind column is not carried.
    timeline = scan.visit_timeline(tracking, [], kinds=[X.BUY_CLICK], slice_seconds=slice_seconds, hot_rows=hot_rows)
    rows = scan.running_max(timeline, {"_prev": position()}, inclusive=False)
    gap = (F.unix_micros("ts") - F.unix_micros(F.col("_prev.ts"))) / F.lit(1000)
    rows = rows.where(F.col("_prev").isNotNull() & (gap <= window_ms)).withColumn("gap_ms", F.floor(gap).cast("long"))
    return rows.select(
        "event_id", F.col("_prev.event_id").alias("prev_click_id"), "gap_ms")


def _quantity_rows(tracking: DataFrame, slice_seconds: int, hot_rows: int) -> DataFrame:
    step = (F.col("kind") == X.QUANTITY_STEP) & F.col("delta").isNotNull()
    timeline = scan.visit_timeline(
        tracking, ["kind", "delta", "product_id"], kinds=[X.QUANTITY_STEP, X.BUY_CLICK],
        slice_seconds=slice_seconds, hot_rows=hot_rows,
        extra_filter=(F.col("kind") == X.BUY_CLICK) | F.col("delta").isNotNull())
    timeline = timeline.withColumn("_d", F.when(step, F.col("delta")).otherwise(F.lit(0)))
    return scan.clamped_running_sum(timeline, "_d", "quantity")


def running_quantity(tracking: DataFrame, slice_seconds: int = scan.DEFAULT_SLICE_SECONDS,
        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """The stepper quantity after each +1/-1 step of a visit: starts at 1, never below 1."""
    rows = _quantity_rows(tracking, slice_seconds, hot_rows).where(F.col("kind") == X.QUANTITY_STEP)
    return rows.select("event_id", "experiment", "visit_id", "ts", "quantity")


def quantity_at_click(tracking: DataFrame, slice_seconds: int = scan.DEFAULT_SLICE_SECONDS,
        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """The quantity selected when each buy click happened."""
    rows = _quantity_rows(tracking, slice_seconds, hot_rows).where(X.is_click("kind"))
    return rows.select("event_id", "experiment", "visit_id", "product_id", "quantity")


def demanded_units_by_product(tracking: DataFrame, slice_seconds: int = scan.DEFAULT_SLICE_SECONDS,
        hot_rows: int = scan.DEFAULT_HOT_ROWS) -> DataFrame:
    """Units visitors tried to buy per experiment and product, from the quantity at each click."""
    clicks = quantity_at_click(tracking, slice_seconds, hot_rows)
    return clicks.groupBy("experiment", "product_id").agg(
        F.count(F.lit(1)).alias("buy_clicks"), F.sum("quantity").alias("units"))



def _visit_summary(tracking: DataFrame) -> DataFrame:
    """Per visit: first event time, first and latest click, latest submission, first submission time."""
    rows = in_visit(tracking).select(*VISIT, "ts", "kind", position_key().alias("_pos"))
    return rows.groupBy(*VISIT).agg(
        F.min("ts").alias("first_ts"),
        F.min(F.when(X.is_click("kind"), F.col("ts"))).alias("first_click_ts"),
        F.min(F.when(X.is_submission("kind"), F.col("ts"))).alias("first_submission_ts"),
        F.max(F.when(X.is_click("kind"), F.col("_pos"))).alias("last_click"),
        F.max(F.when(X.is_submission("kind"), F.col("_pos"))).alias("last_submission"))


def experiment_daily_funnel(tracking: DataFrame) -> DataFrame:
    """Per experiment and UTC day of a visit's first event: visits, clicking and subscribed visits.

    Shows the funnel over time; a visit counts on the day it started.
    """
    visits = _visit_summary(tracking).withColumn(
        "stage", X.visit_stage("last_click", "last_submission"))
    return visits.groupBy("experiment", F.to_date("first_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        X.count_where(F.col("last_click").isNotNull()).alias("clicked_visits"),
        X.count_where(F.col("stage") == X.SUBSCRIBED).alias("subscribed_visits"))


def visit_duration_report(tracking: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per experiment: how long visits take from their first event to the first click and submission.

    Median and 90th percentile in seconds, from bounded quantile summaries
    (rank error at most ``1 / accuracy``), with the number of visits measured.
    """
    visits = _visit_summary(tracking)
    to_click = (F.unix_micros("first_click_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    to_submit = (F.unix_micros("first_submission_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    out = visits.groupBy("experiment").agg(
        F.count(to_click).alias("clicked_visits"),
        F.percentile_approx(to_click, [0.5, 0.9], accuracy).alias("_c"),
        F.count(to_submit).alias("submitting_visits"),
        F.percentile_approx(to_submit, [0.5, 0.9], accuracy).alias("_s"))
    return out.select("experiment", "clicked_visits",
                      F.col("_c")[0].alias("p50_seconds_to_click"), F.col("_c")[1].alias("p90_seconds_to_click"),
                      "submitting_visits",
                      F.col("_s")[0].alias("p50_seconds_to_submit"), F.col("_s")[1].alias("p90_seconds_to_submit"))


def hot_visit_report(tracking: DataFrame, min_events: int = 1000) -> DataFrame:
    """Visits with more than ``min_events`` events, likely automated, and their share of interest.

    Counts are of distinct events; shares are of the clicks and submissions of
    the visit's experiment, so reports can be read with and without them.  The
    per-visit and per-experiment counts are aggregates with a map-side combine.
    """
    events = distinct_events(in_visit(tracking).select("event_id", *VISIT, "kind"))
    per_visit = events.groupBy(*VISIT).agg(
        F.count(F.lit(1)).alias("events"),
        X.count_where(X.is_click("kind")).alias("buy_clicks"),
        X.count_where(X.is_submission("kind")).alias("email_submissions"))
    per_exp = per_visit.groupBy("experiment").agg(
        F.sum("buy_clicks").alias("_exp_clicks"), F.sum("email_submissions").alias("_exp_subs"))
    hot = per_visit.where(F.col("events") > min_events)
    joined = hot.join(per_exp, "experiment")
    return joined.select(*VISIT, "events", "buy_clicks", "email_submissions",
                         X.rate("buy_clicks", "_exp_clicks").alias("click_share"),
                         X.rate("email_submissions", "_exp_subs").alias("submission_share"))


# Expected results as SQL (DuckDB, over views named after the feeds): what the
# queries above return; the tests compare the operators with them.  They use
# plain per-visit windows, which is fine for checking but not for skewed data.

_VISIT_EVENTS = """
ev AS (SELECT DISTINCT event_id, ts, experiment, visit_id, kind, product_id, email, delta FROM tracking
       WHERE experiment IS NOT NULL AND visit_id IS NOT NULL),
ie AS (SELECT * FROM ev WHERE kind IN ('buy_click', 'email_submission'))"""

_ATTRIBUTION = _VISIT_EVENTS + """,
w AS (SELECT *, last_value(CASE WHEN kind = 'buy_click' THEN event_id END IGNORE NULLS) OVER (
        PARTITION BY experiment, visit_id ORDER BY ts, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS click_id FROM ie),
att AS (SELECT w.event_id, w.experiment, w.visit_id, w.ts, w.email, w.click_id,
               c.product_id, c.ts AS click_ts
        FROM w LEFT JOIN ie c ON c.event_id = w.click_id
        WHERE w.kind = 'email_submission')"""

VISIT_STAGE_SQL = "WITH" + _VISIT_EVENTS + """,
last_ie AS (SELECT experiment, visit_id, kind FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment, visit_id ORDER BY ts DESC, event_id DESC) AS rn FROM ie)
  WHERE rn = 1),
v AS (SELECT experiment, visit_id, coalesce(bool_or(kind = 'buy_click'), false) AS has_click
      FROM ev GROUP BY ALL)
SELECT v.experiment, v.visit_id,
       CASE WHEN NOT v.has_click THEN 'browsing'
            WHEN l.kind = 'email_submission' THEN 'subscribed' ELSE 'sold_out' END AS stage
FROM v LEFT JOIN last_ie l ON l.experiment = v.experiment AND l.visit_id = v.visit_id
"""

VISIT_STAGE_SUMMARY_SQL = f"""
WITH s AS ({VISIT_STAGE_SQL})
SELECT experiment, stage, count(*) AS visits FROM s GROUP BY ALL
"""

VISIT_CONVERSION_RATE_SQL = "WITH" + _VISIT_EVENTS + """,
fc AS (SELECT experiment, visit_id, ts, event_id FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment, visit_id ORDER BY ts, event_id) AS rn
    FROM ev WHERE kind = 'buy_click') WHERE rn = 1),
v AS (SELECT DISTINCT experiment, visit_id FROM ev),
f AS (SELECT v.experiment, v.visit_id, fc.event_id IS NOT NULL AS clicked,
             EXISTS (SELECT 1 FROM ev s WHERE s.experiment = v.experiment AND s.visit_id = v.visit_id
                     AND s.kind = 'email_submission'
                     AND (s.ts > fc.ts OR (s.ts = fc.ts AND s.event_id > fc.event_id))) AS converted
      FROM v LEFT JOIN fc ON fc.experiment = v.experiment AND fc.visit_id = v.visit_id)
SELECT experiment, count(*) AS visits, count(*) FILTER (WHERE clicked) AS clicked_visits,
       count(*) FILTER (WHERE converted) AS converted_visits,
       CASE WHEN count(*) FILTER (WHERE clicked) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE converted))::DOUBLE / count(*) FILTER (WHERE clicked) END
         AS visit_conversion_rate
FROM f GROUP BY experiment
"""

ATTRIBUTE_SIGNUPS_SQL = "WITH" + _ATTRIBUTION + """
SELECT event_id, experiment, visit_id, ts, click_id, product_id FROM att
"""

UNCONVERTED_CLICKS_SQL = "WITH" + _ATTRIBUTION + """
SELECT event_id, experiment, visit_id, ts, product_id FROM ie
WHERE kind = 'buy_click' AND event_id NOT IN (SELECT click_id FROM att WHERE click_id IS NOT NULL)
"""

SIGNUP_DELAY_SQL = "WITH" + _ATTRIBUTION + """
SELECT event_id, experiment, click_id, (epoch_us(ts) - epoch_us(click_ts)) / 1000000.0 AS delay_seconds
FROM att WHERE click_id IS NOT NULL
"""

WAITLIST_BY_PRODUCT_SQL = "WITH" + _ATTRIBUTION + """
SELECT product_id, email, min(ts) AS first_ts, count(*) AS submissions
FROM att WHERE click_id IS NOT NULL AND email IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
"""

CONVERSION_RATE_BY_PRODUCT_SQL = "WITH" + _ATTRIBUTION + """,
clicks AS (SELECT product_id, count(*) AS buy_clicks FROM ie WHERE kind = 'buy_click' GROUP BY ALL),
subs AS (SELECT c.product_id, count(*) AS n FROM att JOIN ie c ON c.event_id = att.click_id GROUP BY ALL)
SELECT clicks.product_id, clicks.buy_clicks, coalesce(subs.n, 0) AS email_submissions,
       coalesce(subs.n, 0)::DOUBLE / clicks.buy_clicks AS conversion_rate
FROM clicks LEFT JOIN subs ON subs.product_id IS NOT DISTINCT FROM clicks.product_id
"""

VISIT_STAGE_HISTORY_SQL = "WITH" + _VISIT_EVENTS + """,
n AS (SELECT *, row_number() OVER (PARTITION BY experiment, visit_id ORDER BY ts, event_id) AS rn FROM ie),
s AS (SELECT *,
        max(CASE WHEN kind = 'buy_click' THEN rn END) OVER (PARTITION BY experiment, visit_id ORDER BY rn) AS lc,
        max(CASE WHEN kind = 'email_submission' THEN rn END) OVER (PARTITION BY experiment, visit_id ORDER BY rn)
          AS ls
      FROM n)
SELECT event_id, experiment, visit_id, ts,
       CASE WHEN lc IS NULL THEN 'browsing' WHEN ls > lc THEN 'subscribed' ELSE 'sold_out' END AS stage
FROM s
"""

DOUBLE_CLICK_REPORT_SQL = "WITH" + _VISIT_EVENTS + """,
c AS (SELECT event_id, ts,
        lag(event_id) OVER (PARTITION BY experiment, visit_id ORDER BY ts, event_id) AS prev_click_id,
        lag(ts) OVER (PARTITION BY experiment, visit_id ORDER BY ts, event_id) AS prev_ts
      FROM ev WHERE kind = 'buy_click')
SELECT event_id, prev_click_id, (epoch_us(ts) - epoch_us(prev_ts)) // 1000 AS gap_ms
FROM c WHERE prev_click_id IS NOT NULL AND epoch_us(ts) - epoch_us(prev_ts) <= 1000000
"""

# The stepper quantity uses the closed form of the clamped running sum:
# 1 + S - least(0, min(S_1..S_n)) over the plain prefix sums S.
_QUANTITY = _VISIT_EVENTS + """,
st AS (SELECT *, CASE WHEN kind = 'quantity_step' THEN delta ELSE 0 END AS d FROM ev
       WHERE (kind = 'quantity_step' AND delta IS NOT NULL) OR kind = 'buy_click'),
ps AS (SELECT *, sum(d) OVER (PARTITION BY experiment, visit_id ORDER BY ts, event_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s FROM st),
q AS (SELECT *, (1 + s - least(0, min(s) OVER (PARTITION BY experiment, visit_id ORDER BY ts, event_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))::BIGINT AS quantity FROM ps)"""

RUNNING_QUANTITY_SQL = "WITH" + _QUANTITY + """
SELECT event_id, experiment, visit_id, ts, quantity FROM q WHERE kind = 'quantity_step'
"""

QUANTITY_AT_CLICK_SQL = "WITH" + _QUANTITY + """
SELECT event_id, experiment, visit_id, product_id, quantity FROM q WHERE kind = 'buy_click'
"""

DEMANDED_UNITS_BY_PRODUCT_SQL = "WITH" + _QUANTITY + """
SELECT experiment, product_id, count(*) AS buy_clicks, sum(quantity)::BIGINT AS units
FROM q WHERE kind = 'buy_click' GROUP BY ALL
"""

EXPERIMENT_DAILY_FUNNEL_SQL = "WITH" + _VISIT_EVENTS + """,
last_ie AS (SELECT experiment, visit_id, kind FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment, visit_id ORDER BY ts DESC, event_id DESC) AS rn FROM ie)
  WHERE rn = 1),
v AS (SELECT experiment, visit_id, min(ts) AS first_ts,
             coalesce(bool_or(kind = 'buy_click'), false) AS clicked FROM ev GROUP BY ALL)
SELECT v.experiment, CAST(timezone('UTC', v.first_ts) AS DATE) AS day, count(*) AS visits,
       count(*) FILTER (WHERE v.clicked) AS clicked_visits,
       count(*) FILTER (WHERE v.clicked AND l.kind = 'email_submission') AS subscribed_visits
FROM v LEFT JOIN last_ie l ON l.experiment = v.experiment AND l.visit_id = v.visit_id
GROUP BY ALL
"""

HOT_VISIT_REPORT_SQL = "WITH" + _VISIT_EVENTS + """,
pv AS (SELECT experiment, visit_id, count(*) AS events,
              count(*) FILTER (WHERE kind = 'buy_click') AS buy_clicks,
              count(*) FILTER (WHERE kind = 'email_submission') AS email_submissions FROM ev GROUP BY ALL),
pe AS (SELECT experiment, sum(buy_clicks) AS c, sum(email_submissions) AS s FROM pv GROUP BY experiment)
SELECT pv.experiment, pv.visit_id, pv.events, pv.buy_clicks, pv.email_submissions,
       CASE WHEN pe.c = 0 THEN NULL ELSE pv.buy_clicks / pe.c END AS click_share,
       CASE WHEN pe.s = 0 THEN NULL ELSE pv.email_submissions / pe.s END AS submission_share
FROM pv JOIN pe ON pe.experiment = pv.experiment WHERE pv.events > 1000
"""

EXPERIMENT_SIGNIFICANCE_SQL = """
WITH v AS (SELECT experiment, visit_id, min((ts, event_id)) FILTER (WHERE kind = 'buy_click') AS c,
                  max((ts, event_id)) FILTER (WHERE kind = 'email_submission') AS s
           FROM tracking WHERE experiment IS NOT NULL AND visit_id IS NOT NULL GROUP BY ALL),
e AS (SELECT experiment, count(*)::DOUBLE AS n, (count(*) FILTER (WHERE s IS NOT NULL AND s > c))::DOUBLE AS k
      FROM v WHERE c IS NOT NULL GROUP BY experiment),
t AS (SELECT *, k / n AS p, sum(n) OVER () AS nn, sum(k) OVER () AS kk FROM e)
SELECT experiment, n::BIGINT AS clicked_visits, k::BIGINT AS converted_visits, p AS conversion_rate,
       CASE WHEN k = 0 THEN 0 ELSE (p + 3.8416 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 3.8416 / (4 * n * n)))
            / (1 + 3.8416 / n) END AS rate_low,
       CASE WHEN k = n THEN 1 ELSE (p + 3.8416 / (2 * n) + 1.96 * sqrt(p * (1 - p) / n + 3.8416 / (4 * n * n)))
            / (1 + 3.8416 / n) END AS rate_high,
       CASE WHEN nn > n AND kk > 0 AND kk < nn THEN (p - (kk - k) / (nn - n))
            / sqrt(kk / nn * (1 - kk / nn) * (1 / n + 1 / (nn - n))) END AS z_score
FROM t
"""
