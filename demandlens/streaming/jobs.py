"""The streaming jobs.

``start_*`` functions take a streaming DataFrame and output and checkpoint
paths and return the running query.  With ``live=True`` they refresh on the
periods of the live views; otherwise they process what is available and stop,
which is how the functions of ``(spark, tables_dir)`` below run them before
returning the stored result.  Every job is restartable from its checkpoint.

Deduplication on ``event_id`` keeps every id seen in the state store, because
copies can arrive any time later and late rows must never be dropped; run
these jobs with the RocksDB state store provider when the id count is large.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from demandlens.functions import expressions as X
from demandlens.operators import ingest, scan
from demandlens.operators.events import VISIT, in_visit, position_key
from demandlens.session import ensure_utc, scratch_path
from demandlens.sources import schemas, versions
from demandlens.sources.tables import read_event_log_folder, read_folder, stream_table, with_exact
from demandlens.streaming import sinks


def _interest(stream: DataFrame) -> DataFrame:
    return stream.where(X.is_interest("kind"))


# Append outputs.

def start_tracking_feed(stream: DataFrame, path: str, checkpoint: str, tz: str = "UTC",
                        live: bool = False) -> StreamingQuery:
    """Stateless listing of clicks and submissions with a display date, appended by kind."""
    rows = _interest(stream).select("event_id", "kind", X.format_us_datetime("ts", tz).alias("date"),
                                    "product_id", "email")
    return sinks.append_files(rows, path, checkpoint, live, sinks.LISTING_REFRESH, ["kind"])


def start_event_log_archive(stream: DataFrame, path: str, checkpoint: str, live: bool = False) -> StreamingQuery:
    """Archive each click and submission once as a log record, partitioned by tag."""
    records = ingest.encode_event_log(_interest(stream).dropDuplicates(["event_id"]), distinct=False)
    return sinks.append_files(with_exact(records, "name"), path, checkpoint, live, sinks.LISTING_REFRESH, ["name"])


def start_dedup_tracking(stream: DataFrame, path: str, checkpoint: str, live: bool = False) -> StreamingQuery:
    """Emit each tracking event once, whatever batch its copies arrive in."""
    rows = stream.select(schemas.TRACKING.fieldNames()).dropDuplicates(["event_id"])
    return sinks.append_files(rows, path, checkpoint, live, sinks.LISTING_REFRESH)


def start_request_ingest(requests: DataFrame, events_path: str, quarantine_path: str, checkpoint_root: str,
                         live: bool = False) -> list[StreamingQuery]:
    """Tracking events from acknowledged tracking requests; failed requests to quarantine.

    Two queries read the same source, each with its own checkpoint and its own
    exactly-once file sink.
    """
    # Each query keeps only the ids of its own rows in its state.
    ok, failed = ingest.split_failed_requests(requests)
    events = ingest.ingest_track_requests(ok, distinct=False).dropDuplicates(["event_id"])
    failed = failed.dropDuplicates(["event_id"])
    q_events = sinks.append_files(events, events_path, f"{checkpoint_root}/events", live, sinks.LISTING_REFRESH)
    q_failed = sinks.append_files(failed.select(schemas.QUARANTINE.fieldNames()), quarantine_path,
                                  f"{checkpoint_root}/quarantine", live, sinks.LISTING_REFRESH, ["reason"])
    return [q_events, q_failed]


# Complete outputs.

def start_interest_counts(stream: DataFrame, path: str, checkpoint: str, by: Sequence[str] = (),
                          live: bool = False) -> StreamingQuery:
    """All-time click and submission totals, overall (one row) or per key, copies counted once."""
    rows = _interest(stream).select("event_id", "kind", *by).dropDuplicates(["event_id"])
    totals = rows.groupBy(*by).agg(X.count_where(X.is_click("kind")).alias("buy_clicks"),
                                   X.count_where(X.is_submission("kind")).alias("email_submissions"))
    return sinks.replace_table(totals, path, checkpoint, live, sinks.COUNTER_REFRESH)


def start_conversion_rate(stream: DataFrame, path: str, checkpoint: str, live: bool = False) -> StreamingQuery:
    """Per experiment: clicks, submissions and rate, for every experiment seen.

    Rows that are not interest events carry no id, so the deduplication state
    holds a few entries per experiment for them (dealt out by a salt, as they are
    most of the feed) and one per click or submission.
    """
    interest = X.is_interest("kind")
    rows = stream.select("experiment", F.when(interest, F.col("event_id")).alias("_eid"),
                         F.when(interest, F.col("kind")).alias("_kind"),
                         F.when(~F.coalesce(interest, F.lit(False)), F.pmod("event_id", F.lit(64))).alias("_salt"))
    rows = rows.dropDuplicates(["experiment", "_eid", "_kind", "_salt"])
    counted = rows.groupBy("experiment").agg(
        X.count_where(X.is_click("_kind")).alias("buy_clicks"),
        X.count_where(X.is_submission("_kind")).alias("email_submissions"))
    out = counted.select("experiment", "buy_clicks", "email_submissions",
                         X.rate("email_submissions", "buy_clicks").alias("conversion_rate"))
    return sinks.replace_table(out, path, checkpoint, live, sinks.COUNTER_REFRESH)


# Update outputs, kept as change logs.

def start_visit_stage(stream: DataFrame, path: str, checkpoint: str, live: bool = False) -> StreamingQuery:
    """Each visit's stage, updated as its events arrive, in any order.

    The state per visit is two maxima, which do not depend on arrival order or
    on copies.
    """
    rows = in_visit(stream).select(*VISIT, "kind", position_key().alias("_pos"))
    latest = rows.groupBy(*VISIT).agg(
        F.max(F.when(X.is_click("kind"), F.col("_pos"))).alias("_c"),
        F.max(F.when(X.is_submission("kind"), F.col("_pos"))).alias("_s"))
    out = latest.select(*VISIT, X.visit_stage("_c", "_s").alias("stage"))
    return sinks.append_changes(out, path, checkpoint, live, sinks.COUNTER_REFRESH)


def start_restock_waitlist(stream: DataFrame, path: str, checkpoint: str, live: bool = False) -> StreamingQuery:
    """The waitlist per experiment and address as typed, updated as submissions arrive."""
    rows = (stream.where(X.is_submission("kind")).select("event_id", "experiment", "email", "ts")
            .dropDuplicates(["event_id"]))
    out = rows.groupBy("experiment", "email").agg(F.min("ts").alias("first_ts"),
                                                  F.count(F.lit(1)).alias("submissions"))
    return sinks.append_changes(out, path, checkpoint, live, sinks.COUNTER_REFRESH)


def start_latest_snapshot(polls: DataFrame, path: str, checkpoint: str, live: bool = False) -> StreamingQuery:
    """Per source, the ok poll with the highest id and its list sizes; late polls never win."""
    from demandlens.operators.snapshots import snapshot_sizes
    sized = snapshot_sizes(polls).where(F.col("ok"))
    best = sized.groupBy("source_id").agg(
        F.max(F.struct("poll_id", "purchases_count", "emails_count")).alias("_b"))
    out = best.select("source_id", F.col("_b.poll_id").alias("poll_id"),
                      F.col("_b.purchases_count").alias("purchases_count"),
                      F.col("_b.emails_count").alias("emails_count"))
    return sinks.append_changes(out, path, checkpoint, live, sinks.LISTING_REFRESH)


# Ordered results of a visit.  The state of such a stream is keyed by visit and time
# slice and holds the slice's events, so a micro-batch works on the slices that it
# touches, however long the visit or late the event.  It stores what can be said
# within a slice and a summary of the slice; what earlier slices add is a join with
# the summaries when the result is read.

SLICE_KEYS = (*VISIT, scan.SLICE)
EVENTS, SLICES = "events", "slices"


def _start_slices(stream: DataFrame, columns: Sequence[str], scanned: Callable[[DataFrame], DataFrame],
                  summary: Mapping[str, Column], path: str, checkpoint: str, live: bool,
                  slice_seconds: int) -> StreamingQuery:
    """Keep the scanned events of every touched slice, and its ``summary``, in two change logs.

    ``scanned`` gets a slice's events, copies dropped, and returns the rows to keep
    (those with ``_keep``) among others that only count for the summary.
    """
    grouped = in_visit(stream).groupBy(*VISIT, scan.slice_number(slice_seconds).alias(scan.SLICE)).agg(
        F.collect_set(F.struct("event_id", "ts", *columns)).alias("_events"))

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = scanned(batch.select(*SLICE_KEYS, F.inline("_events"))).persist()
        # The summaries come first, so that whoever reads meanwhile finds one for every event.
        sinks.write_changes(rows.groupBy(*SLICE_KEYS).agg(*[v.alias(n) for n, v in summary.items()]),
                            f"{path}/{SLICES}", batch_id)
        sinks.write_changes(rows.where("_keep").drop("_keep"), f"{path}/{EVENTS}", batch_id)
        rows.unpersist()

    writer = grouped.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    return sinks.with_trigger(writer, live, sinks.LISTING_REFRESH).start()


def _current_events(spark: SparkSession, path: str, carried: Mapping[str, Column], values: Sequence[str]) -> DataFrame:
    """The kept events with what the earlier slices of their visit add up to."""
    slices = sinks.read_changes(spark, f"{path}/{SLICES}")
    names = [c for c in slices.columns if c not in (*SLICE_KEYS, sinks.BATCH_ID)]
    before = sinks.latest_rows(spark, f"{path}/{SLICES}", SLICE_KEYS, names)
    for name, value in carried.items():
        before = before.withColumn(name, value)
    events = sinks.latest_rows(spark, f"{path}/{EVENTS}", ["event_id"], [*SLICE_KEYS, *values])
    return events.join(before.select(*SLICE_KEYS, *carried), list(SLICE_KEYS))


def start_previous_clicks(stream: DataFrame, path: str, checkpoint: str, kind: str, live: bool = False,
                          slice_seconds: int = scan.DEFAULT_SLICE_SECONDS) -> StreamingQuery:
    """Find the latest earlier click of its visit for every event of ``kind``, revised by late clicks.

    Read the result with :func:`previous_clicks`.
    """
    def scanned(events: DataFrame) -> DataFrame:
        click = F.when(X.is_click("kind"), F.struct("ts", "event_id", "product_id"))
        return events.select(*SLICE_KEYS, "event_id", "ts", click.alias("_click"),
                             F.max(click).over(scan.in_slice(inclusive=False)).alias("click"),
                             (F.col("kind") == kind).alias("_keep"))

    rows = stream.where(F.col("kind").isin(X.BUY_CLICK, kind))
    return _start_slices(rows, ["kind", "product_id"], scanned, {"last_click": F.max("_click")}, path, checkpoint, live,
                         slice_seconds)


def previous_clicks(spark: SparkSession, path: str) -> DataFrame:
    """``event_id``, ``ts`` and ``click`` (ts, event_id, product_id), null if the visit had none before."""
    earlier = {"_earlier": F.max("last_click").over(scan.earlier_slices())}
    rows = _current_events(spark, path, earlier, ["ts", "click"])
    return rows.select("event_id", "ts", F.coalesce("click", "_earlier").alias("click"))


def start_attribute_signups(stream: DataFrame, path: str, checkpoint: str, live: bool = False) -> StreamingQuery:
    """Attribute submissions to the latest earlier click of their visit as events stream in.

    Read the result with :func:`attributed_signups`.
    """
    return start_previous_clicks(stream, path, checkpoint, X.EMAIL_SUBMISSION, live)


def attributed_signups(spark: SparkSession, path: str) -> DataFrame:
    """The current attribution of every submission."""
    return previous_clicks(spark, path).select("event_id", F.col("click.event_id").alias("click_id"), "click.product_id")


def start_double_click_alerts(stream: DataFrame, path: str, checkpoint: str, live: bool = False) -> StreamingQuery:
    """Watch for buy clicks that repeat the previous click of their visit.

    Read the alerts with :func:`double_clicks`.
    """
    return start_previous_clicks(stream, path, checkpoint, X.BUY_CLICK, live)


def double_clicks(spark: SparkSession, path: str, window_ms: int = 1000) -> DataFrame:
    """The clicks that follow the previous one of their visit within ``window_ms``."""
    gap = (F.unix_micros("ts") - F.unix_micros("click.ts")) / F.lit(1000)
    rows = previous_clicks(spark, path).where(gap <= window_ms)
    return rows.select("event_id", F.col("click.event_id").alias("prev_click_id"), F.floor(gap).cast("long").alias("gap_ms"))


def start_running_quantity(stream: DataFrame, path: str, checkpoint: str, live: bool = False,
                           slice_seconds: int = scan.DEFAULT_SLICE_SECONDS) -> StreamingQuery:
    """Follow the stepper quantity of every visit, revised when late steps arrive.

    A slice's steps are kept with their sum and lowest sum so far, from which
    :func:`running_quantities` gets the quantity (see ``scan.clamped_running_sum``).
    """
    def scanned(events: DataFrame) -> DataFrame:
        steps = events.withColumn("_sum", F.sum(F.col("delta").cast("long")).over(scan.in_slice(inclusive=True)))
        lowest = F.min("_sum").over(scan.in_slice(inclusive=True))
        return steps.select(*SLICE_KEYS, "event_id", "ts", "_sum", lowest.alias("_lowest"), "delta", F.lit(True).alias("_keep"))

    steps = stream.where((F.col("kind") == X.QUANTITY_STEP) & F.col("delta").isNotNull())
    return _start_slices(steps, ["delta"], scanned, {"_total": F.sum(F.col("delta").cast("long")), "_low": F.min("_sum")},
                         path, checkpoint, live, slice_seconds)


def running_quantities(spark: SparkSession, path: str) -> DataFrame:
    """The quantity after each step: from 1 on, never below 1."""
    before = scan.earlier_slices()
    rows = _current_events(spark, path, {
        "_start": F.coalesce(F.sum("_total").over(before), F.lit(0)),
        "_start_low": F.min(F.col("_start") + F.col("_low")).over(before)}, ["ts", "_sum", "_lowest"])
    lowest = F.least(F.lit(0), "_start_low", F.col("_start") + F.col("_lowest"))
    return rows.select("event_id", *VISIT, "ts", (1 + F.col("_start") + F.col("_sum") - lowest).alias("quantity"))


def start_windowed_interest(stream: DataFrame, path: str, checkpoint: str, live: bool = False) -> StreamingQuery:
    """Hourly clicks and submissions per experiment, open hours included.

    The counts are state, so an event revises its hour however late it is, and no
    stored event is read again.
    """
    rows = _interest(stream).select("event_id", "ts", "experiment", "kind").dropDuplicates(["event_id"])
    counted = rows.groupBy("experiment", F.date_trunc("hour", "ts").alias("window_start")).agg(
        X.count_where(X.is_click("kind")).alias("buy_clicks"),
        X.count_where(X.is_submission("kind")).alias("email_submissions"))
    return sinks.append_changes(counted, path, checkpoint, live, sinks.COUNTER_REFRESH)


# Runs over a folder of feed tables: process everything available, then read the result.

def _tracking_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return stream_table(spark, tables_dir, "tracking")


def _paths(spark: SparkSession, label: str) -> tuple[str, str]:
    root = scratch_path(spark, label)
    return f"{root}/out", f"{root}/checkpoint"


def stream_tracking_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the click and email feed over the tracking feed and read what it appended."""
    out, ck = _paths(spark, "tracking_feed")
    sinks.run(start_tracking_feed(_tracking_stream(spark, tables_dir), out, ck))
    schema = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("date", T.StringType()),
                           T.StructField("product_id", T.StringType()), T.StructField("email", T.StringType()),
                           T.StructField("kind", T.StringType())])
    return read_folder(spark, out, schema).select("event_id", "kind", "date", "product_id", "email")


def event_log_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the log archive over the tracking feed and read the archive."""
    out, ck = _paths(spark, "event_log_archive")
    sinks.run(start_event_log_archive(_tracking_stream(spark, tables_dir), out, ck))
    return read_event_log_folder(spark, out)


def stream_dedup_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the deduplicating stream over the tracking feed and read what it emitted."""
    out, ck = _paths(spark, "dedup_tracking")
    sinks.run(start_dedup_tracking(_tracking_stream(spark, tables_dir), out, ck))
    return read_folder(spark, out, schemas.TRACKING)


def request_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the request ingest over the requests feed and read the events it wrote."""
    ensure_utc(spark)
    root = scratch_path(spark, "request_ingest")
    for q in start_request_ingest(stream_table(spark, tables_dir, "requests"), f"{root}/events",
                                  f"{root}/quarantine", f"{root}/checkpoint"):
        sinks.run(q)
    schema = T.StructType([f for f in schemas.TRACKING.fields if f.name != "delta"])
    return read_folder(spark, f"{root}/events", schema)


def stream_windowed_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the hourly counts over the tracking feed and read the current ones."""
    out, ck = _paths(spark, "windowed_interest")
    sinks.run(start_windowed_interest(_tracking_stream(spark, tables_dir), out, ck))
    current = sinks.latest_rows(spark, out, ["experiment", "window_start"], ["buy_clicks", "email_submissions"])
    return current.select("experiment", "window_start", (F.col("window_start") + F.expr("interval 1 hour"))
                          .alias("window_end"), "buy_clicks", "email_submissions")


def stream_interest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live totals over the tracking feed and read the final table."""
    out, ck = _paths(spark, "interest_counts")
    sinks.run(start_interest_counts(_tracking_stream(spark, tables_dir), out, ck))
    return versions.read(spark, out)


def stream_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live per-experiment rates over the tracking feed and read the final table."""
    out, ck = _paths(spark, "conversion_rate")
    sinks.run(start_conversion_rate(_tracking_stream(spark, tables_dir), out, ck))
    return versions.read(spark, out)


def stream_visit_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live visit stages over the tracking feed and read the current stages."""
    out, ck = _paths(spark, "visit_stage")
    sinks.run(start_visit_stage(_tracking_stream(spark, tables_dir), out, ck))
    return sinks.latest_rows(spark, out, list(VISIT), ["stage"])


def stream_restock_waitlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live waitlist over the tracking feed and read the current list."""
    out, ck = _paths(spark, "restock_waitlist")
    sinks.run(start_restock_waitlist(_tracking_stream(spark, tables_dir), out, ck))
    return sinks.latest_rows(spark, out, ["experiment", "email"], ["first_ts", "submissions"])


def stream_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live latest-snapshot tracker over the polls and read the current rows."""
    ensure_utc(spark)
    out, ck = _paths(spark, "latest_snapshot")
    sinks.run(start_latest_snapshot(stream_table(spark, tables_dir, "snapshots"), out, ck))
    return sinks.latest_rows(spark, out, ["source_id"], ["poll_id", "purchases_count", "emails_count"])


def stream_attribute_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live attribution over the tracking feed and read the current attributions."""
    out, ck = _paths(spark, "attribute_signups")
    sinks.run(start_attribute_signups(_tracking_stream(spark, tables_dir), out, ck))
    return attributed_signups(spark, out)


def stream_double_click_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live double-click check over the tracking feed and read the current alerts."""
    out, ck = _paths(spark, "double_clicks")
    sinks.run(start_double_click_alerts(_tracking_stream(spark, tables_dir), out, ck))
    return double_clicks(spark, out)


def stream_running_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the live stepper quantity over the tracking feed and read the current quantities."""
    out, ck = _paths(spark, "running_quantity")
    sinks.run(start_running_quantity(_tracking_stream(spark, tables_dir), out, ck))
    return running_quantities(spark, out)


# Expected results as SQL (DuckDB, over views named after the feeds): what the
# streaming jobs hold once all input is processed; the tests compare with them.

STREAM_TRACKING_FEED_SQL = """
SELECT event_id, kind, strftime(timezone('UTC', ts), '%-m/%-d/%Y, %-I:%M:%S %p') AS date, product_id, email
FROM tracking WHERE kind IN ('buy_click', 'email_submission')
"""

REQUEST_INGEST_STREAM_SQL = """
SELECT DISTINCT event_id, ts, experiment, visit_id,
       CASE WHEN path = '/api/track/buy' THEN 'buy_click' ELSE 'email_submission' END AS kind,
       CAST(NULL AS VARCHAR) AS product_id,
       CASE WHEN path = '/api/track/email' AND json_valid(body) AND json_type(body) = 'OBJECT'
                 AND json_type(body, '$.email') = 'VARCHAR' THEN json_extract_string(body, '$.email') END AS email
FROM requests WHERE status BETWEEN 200 AND 299 AND path IN ('/api/track/buy', '/api/track/email')
"""


def _attribution_sql() -> str:
    from demandlens.operators.funnel import ATTRIBUTE_SIGNUPS_SQL
    return f"SELECT event_id, click_id, product_id FROM ({ATTRIBUTE_SIGNUPS_SQL})"


STREAM_ATTRIBUTE_SIGNUPS_SQL = _attribution_sql()

STREAM_LATEST_SNAPSHOT_SQL = """
WITH p AS (SELECT DISTINCT source_id, poll_id, status, body FROM snapshots),
ok AS (SELECT * FROM p WHERE coalesce(status BETWEEN 200 AND 299 AND CASE WHEN json_valid(body)
         THEN json_type(body) = 'OBJECT' AND json_type(body, '$.purchases') = 'ARRAY'
              AND json_type(body, '$.emails') = 'ARRAY' ELSE false END, false)),
best AS (SELECT source_id, max(poll_id) AS poll_id FROM ok GROUP BY source_id)
SELECT ok.source_id, ok.poll_id, json_array_length(ok.body, '$.purchases')::INTEGER AS purchases_count,
       json_array_length(ok.body, '$.emails')::INTEGER AS emails_count
FROM ok JOIN best ON best.source_id = ok.source_id AND best.poll_id = ok.poll_id
"""
