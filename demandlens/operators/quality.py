"""Data-quality reports on the raw feeds: copies, lateness, failures, bad input."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.functions import expressions as X
from demandlens.operators.events import distinct_events
from demandlens.operators.ingest import UNKNOWN, classify_content

# Id blocks whose maxima one task of the late-arrival scan combines.
SUPER_BLOCK = 4096


def duplicate_delivery_report(tracking: DataFrame) -> DataFrame:
    """Per UTC day of ``ts``: rows, distinct events and redelivered copies.

    Copies share ``ts``, so grouping by ``(day, event_id)`` first counts each
    event once; the shuffle is keyed by event id, so it spreads evenly.
    """
    per_event = (tracking.select(F.to_date("ts").alias("day"), "event_id")
                 .groupBy("day", "event_id").agg(F.count(F.lit(1)).alias("n")))
    out = per_event.groupBy("day").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("events"))
    return out.select("day", "rows", "events", (F.col("rows") - F.col("events")).alias("copies"))


def late_arrival_report(tracking: DataFrame, min_seconds: float = 3600.0, id_block: int = 1 << 18) -> DataFrame:
    """Events stamped long before an event that arrived earlier (has a smaller id).

    Lateness is the largest ``ts`` among smaller ids minus the event's own
    ``ts``.  That is a prefix maximum in id order over the whole table, so it
    runs as a parallel prefix scan: ids are cut into blocks of ``id_block``,
    each block's maximum is computed in parallel, and a window inside each block
    finishes the job.  The carry-in of a block comes from two levels, the blocks
    before it in its super-block and the super-blocks before that, so no task sees
    many rows even if ids are sparse.
    """
    block = F.coalesce(F.floor(F.col("event_id") / F.lit(id_block)), F.lit(0).cast("long"))
    rows = tracking.select("event_id", "ts").withColumn("_blk", block)
    # Copies are dropped with a map-side combine before the block shuffle, so a
    # large group of copies of one event never lands whole in one task.
    rows = rows.distinct().repartition("_blk")
    per_block = rows.groupBy("_blk").agg(F.max("ts").alias("_bmax"))
    per_block = per_block.withColumn("_sup", F.floor(F.col("_blk") / F.lit(SUPER_BLOCK)))
    before = (Window.unboundedPreceding, -1)
    per_super = per_block.groupBy("_sup").agg(F.max("_bmax").alias("_smax")).select("_sup", F.max("_smax").over(
        Window.orderBy("_sup").rowsBetween(*before)).alias("_outer"))
    inner = F.max("_bmax").over(Window.partitionBy("_sup").orderBy("_blk").rowsBetween(*before))
    carry = (per_block.select("_blk", "_sup", inner.alias("_inner")).join(per_super, "_sup")
             .select("_blk", F.greatest("_inner", "_outer").alias("_carry")))
    joined = rows.join(carry, "_blk", "inner")
    w = Window.partitionBy("_blk").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    latest_before = F.greatest(F.col("_carry"), F.max("ts").over(w))
    lateness = (F.unix_micros(latest_before) - F.unix_micros("ts")) / F.lit(1_000_000.0)
    out = joined.select("event_id", "ts", lateness.alias("lateness_seconds"))
    return out.where(F.col("lateness_seconds") > min_seconds)


def path_reconciliation(tracking: DataFrame, event_log: DataFrame, requests: DataFrame) -> DataFrame:
    """Per UTC day and experiment: clicks and submissions as each tracking path saw them.

    ``agree`` tells whether the event feed, the remote log and the server's
    acknowledged requests have the same counts.  Each path is reduced to counts
    per day and experiment before they meet.
    """
    content, acknowledged = F.col("content"), F.col("status").between(200, 299)
    paths = {
        "feed": (tracking, "experiment", X.is_click("kind"), X.is_submission("kind")),
        "log": (event_log, "name", content == X.CLICK_CONTENT, X.is_valid_email(content)),
        "request": (requests, "experiment", acknowledged & (F.col("path") == X.BUY_PATH),
                    acknowledged & (F.col("path") == X.EMAIL_PATH)),
    }
    counted = None
    for path, (rows, tag, click, submission) in paths.items():
        events = rows.where(click | submission).select(
            "event_id", F.to_date("ts").alias("day"), F.col(tag).alias("experiment"), click.alias("_click")).distinct()
        part = events.groupBy("day", "experiment").agg(
            X.count_where(F.col("_click")).alias("clicks"), X.count_where(~F.col("_click")).alias("submissions"))
        part = part.withColumn("path", F.lit(path))
        counted = part if counted is None else counted.unionAll(part)
    names = [f"{path}_{what}" for what in ("clicks", "submissions") for path in paths]
    value = lambda name: F.coalesce(F.sum(F.when(F.col("path") == name.split("_")[0], F.col(name.split("_")[1]))),
                                    F.lit(0)).alias(name)
    same = lambda what: ((F.col(f"feed_{what}") == F.col(f"log_{what}"))
                         & (F.col(f"feed_{what}") == F.col(f"request_{what}")))
    return counted.groupBy("day", "experiment").agg(*map(value, names)).withColumn(
        "agree", same("clicks") & same("submissions"))


def request_failure_summary(requests: DataFrame) -> DataFrame:
    """Requests per UTC day and exact path, split by outcome."""
    rows = distinct_events(requests.select("event_id", "ts", "path", "status"))
    outcome = X.request_outcome("status")
    return rows.groupBy(F.to_date("ts").alias("day"), "path").agg(
        F.count(F.lit(1)).alias("requests"),
        X.count_where(outcome == X.OK).alias("ok"),
        X.count_where(outcome == X.HTTP_ERROR).alias("http_error"),
        X.count_where(outcome == X.NETWORK_ERROR).alias("network_error"))


def invalid_email_report(tracking: DataFrame) -> DataFrame:
    """Per experiment: submissions whose cleaned address is valid, empty or malformed."""
    rows = distinct_events(tracking.where(X.is_submission("kind")).select("event_id", "experiment", "email"))
    cleaned = X.clean_email("email")
    empty = cleaned.isNull() | (cleaned == "")
    valid = ~empty & X.is_valid_email(cleaned)
    return rows.groupBy("experiment").agg(
        F.count(F.lit(1)).alias("submissions"),
        X.count_where(empty).alias("empty"),
        X.count_where(~empty & ~valid).alias("invalid"),
        X.count_where(valid).alias("valid"))


def log_interest_by_name(log: DataFrame) -> DataFrame:
    """Per log tag: clicks, submissions and their ratio, counted over distinct records."""
    rows = distinct_events(log.select("event_id", "name", "content"))
    kind = classify_content("content")
    out = rows.groupBy("name").agg(
        X.count_where(kind == X.BUY_CLICK).alias("buy_clicks"),
        X.count_where(kind == X.EMAIL_SUBMISSION).alias("email_submissions"))
    return out.withColumn("conversion_rate", X.rate("email_submissions", "buy_clicks"))


def log_quality_summary(log: DataFrame) -> DataFrame:
    """Per log tag: rows, distinct records and how the records classify."""
    per_record = log.groupBy("name", "event_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("content").alias("content"))
    kind = classify_content("content")
    return per_record.groupBy("name").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("records"),
        X.count_where(kind == X.BUY_CLICK).alias("buy_clicks"),
        X.count_where(kind == X.EMAIL_SUBMISSION).alias("email_submissions"),
        X.count_where(kind == UNKNOWN).alias("unknown"))


# Expected results as SQL (DuckDB, over views named after the feeds): what the
# queries above return; the tests compare the operators with them.

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS rows, count(DISTINCT event_id) AS events,
       count(*) - count(DISTINCT event_id) AS copies
FROM tracking GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts FROM tracking),
m AS (SELECT *, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM e)
SELECT event_id, ts, (epoch_us(prev_max) - epoch_us(ts)) / 1000000.0 AS lateness_seconds
FROM m WHERE epoch_us(prev_max) - epoch_us(ts) > 3600000000
"""

REQUEST_FAILURE_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT event_id, ts, path, status FROM requests)
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, path, count(*) AS requests,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
       count(*) FILTER (WHERE status IS NOT NULL AND NOT status BETWEEN 200 AND 299) AS http_error,
       count(*) FILTER (WHERE status IS NULL) AS network_error
FROM r GROUP BY ALL
"""


def _invalid_email_report_sql() -> str:
    from demandlens.operators.ingest import clean_email_sql, valid_email_sql
    return f"""
WITH s AS (SELECT DISTINCT event_id, experiment, {clean_email_sql('email')} AS e FROM tracking
           WHERE kind = 'email_submission'),
f AS (SELECT experiment, e IS NULL OR e = '' AS is_empty, {valid_email_sql('e')} AS ok FROM s)
SELECT experiment, count(*) AS submissions, count(*) FILTER (WHERE is_empty) AS empty,
       count(*) FILTER (WHERE NOT is_empty AND NOT ok) AS invalid,
       count(*) FILTER (WHERE NOT is_empty AND ok) AS valid
FROM f GROUP BY experiment
"""


def _log_kind_sql() -> str:
    from demandlens.operators.ingest import valid_email_sql
    return (f"CASE WHEN content = 'clicked buy' THEN 'buy_click' WHEN {valid_email_sql('content')} "
            f"THEN 'email_submission' ELSE 'unknown' END")


INVALID_EMAIL_REPORT_SQL = _invalid_email_report_sql()

ADMIN_COUNTER_REFRESH_SQL = f"""
WITH r AS (SELECT DISTINCT event_id, name, content FROM event_log),
k AS (SELECT name, {_log_kind_sql()} AS kind FROM r),
c AS (SELECT name, count(*) FILTER (WHERE kind = 'buy_click') AS buy_clicks,
             count(*) FILTER (WHERE kind = 'email_submission') AS email_submissions FROM k GROUP BY name)
SELECT name, buy_clicks, email_submissions,
       CASE WHEN buy_clicks = 0 THEN NULL ELSE email_submissions::DOUBLE / buy_clicks END AS conversion_rate
FROM c
"""

LOG_QUALITY_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT event_id, name, content FROM event_log),
k AS (SELECT name, {_log_kind_sql()} AS kind FROM r),
c AS (SELECT name, count(*) AS records, count(*) FILTER (WHERE kind = 'buy_click') AS buy_clicks,
             count(*) FILTER (WHERE kind = 'email_submission') AS email_submissions,
             count(*) FILTER (WHERE kind = 'unknown') AS unknown FROM k GROUP BY name),
n AS (SELECT name, count(*) AS rows FROM event_log GROUP BY name)
SELECT c.name, n.rows, c.records, c.buy_clicks, c.email_submissions, c.unknown
FROM c JOIN n ON n.name IS NOT DISTINCT FROM c.name
"""


def _reconciliation_sql() -> str:
    from demandlens.operators.ingest import valid_email_sql
    return f"""
WITH e AS (
  SELECT DISTINCT 'f' AS path, event_id, ts, experiment, kind = 'buy_click' AS click FROM tracking
  WHERE kind IN ('buy_click', 'email_submission')
  UNION ALL SELECT DISTINCT 'l', event_id, ts, name, content = 'clicked buy' FROM event_log
  WHERE content = 'clicked buy' OR {valid_email_sql('content')}
  UNION ALL SELECT DISTINCT 'r', event_id, ts, experiment, path = '/api/track/buy' FROM requests
  WHERE status BETWEEN 200 AND 299 AND path IN ('/api/track/buy', '/api/track/email'))
SELECT timezone('UTC', ts)::DATE AS day, experiment,
       count(*) FILTER (WHERE click AND path = 'f') AS feed_clicks,
       count(*) FILTER (WHERE click AND path = 'l') AS log_clicks,
       count(*) FILTER (WHERE click AND path = 'r') AS request_clicks,
       count(*) FILTER (WHERE NOT click AND path = 'f') AS feed_submissions,
       count(*) FILTER (WHERE NOT click AND path = 'l') AS log_submissions,
       count(*) FILTER (WHERE NOT click AND path = 'r') AS request_submissions,
       feed_clicks = log_clicks AND feed_clicks = request_clicks
         AND feed_submissions = log_submissions AND feed_submissions = request_submissions AS agree
FROM e GROUP BY 1, 2
"""


PATH_RECONCILIATION_SQL = _reconciliation_sql()
