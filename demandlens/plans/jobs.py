"""Jobs that write tables: capture, import, export, loads and merges.

Each job has a library form that takes DataFrames and output paths, and a form
of ``(spark, tables_dir)`` that reads the feeds, writes below the session's
shared checkpoint folder and returns what it stored, read back with a fixed
schema.  Writes never overwrite what is stored: reports and counters become a new
version of their table (:mod:`demandlens.sources.versions`), exports need new folders.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.functions import expressions as X
from demandlens.operators import counters as C
from demandlens.operators import ingest, people, quality, snapshots, waitlist
from demandlens.operators.events import distinct_events, position_key
from demandlens.session import ensure_utc, scratch_path
from demandlens.sources import schemas, versions
from demandlens.sources.scratch import passing, settle
from demandlens.sources.tables import (ID_FILTERS, JSON_TIMESTAMP, append_event_log, path_exists, read_event_log_folder,
                                       read_folder, read_partitioned, read_table, with_exact)

DAY = "day"
#: A batch of at most so many new records is looked up by its ids, a larger one by its days.
LOOKED_UP_IDS = 1_000
#: Rows of the clean tracking table that one task sorts and writes, about.
ROWS_PER_TASK = 250_000
#: An event with more copies is reduced before the rows are dealt out.
MANY_COPIES = 50_000
#: Most such events, and the ids or days counted at a time to find them.
LISTED_IDS, TRACKED_IDS = 1_000, 10_000


# Event capture: requests -> clean log records.

def _stored_ids(spark: SparkSession, path: str, schema: T.StructType, arrived: DataFrame) -> DataFrame:
    """The event ids that a folder already holds, as far as ``arrived`` rows can repeat them.

    Copies of an event share its time.  So only the days of the new rows matter: their
    time ranges are pushed down, and files of other days are skipped by their statistics.
    The ids of a small batch are pushed down too: a file's Bloom filter then tells that
    it holds none of them, and only files with a hit are read.
    """
    stored = read_folder(spark, path, schema)
    counts = {r[0]: r[1] for r in arrived.groupBy(F.to_date("ts")).count().collect()}
    if sum(counts.values()) <= LOOKED_UP_IDS:
        stored = stored.where(F.col("event_id").isin([r[0] for r in arrived.select("event_id").collect()]))
    days = sorted(day for day in counts if day is not None)
    wanted = F.col("ts").isNull()
    for i, day in enumerate(days):
        if not i or (day - days[i - 1]).days > 1:
            first = day
        if i + 1 == len(days) or (days[i + 1] - day).days > 1:
            wanted |= (F.col("ts") >= F.lit(first).cast("timestamp")) & (
                F.col("ts") < F.lit(day + timedelta(days=1)).cast("timestamp"))
    return stored.where(wanted).select("event_id")


def capture_requests(spark: SparkSession, requests: DataFrame, log_path: str, quarantine_path: str) -> DataFrame:
    """Append clean log records for acknowledged tracking requests; quarantine failed ones.

    Failed requests (no 2xx) go only to ``quarantine_path`` with their reason.
    Buy requests become ``clicked buy`` records; email requests become the
    cleaned address, and are rejected when it is not a valid address.  Records
    and quarantined requests whose ``event_id`` is already stored are skipped,
    so a rerun or a restart appends nothing twice.
    """
    rows = distinct_events(requests)
    ok, failed = ingest.split_failed_requests(rows)
    if path_exists(spark, quarantine_path):
        failed = failed.join(_stored_ids(spark, quarantine_path, schemas.QUARANTINE, failed), "event_id", "left_anti")
    (failed.select(schemas.QUARANTINE.fieldNames()).write.mode("append").options(**ID_FILTERS)
     .partitionBy("reason").parquet(quarantine_path))

    events = ingest.ingest_track_requests(ok, distinct=False)
    events = ingest.validate_emails(events, "email")
    kept = events.where(X.is_click("kind") | F.col("email_valid"))
    records = kept.select("event_id", "ts", "visit_id", F.col("experiment").alias("name"),
                          F.when(X.is_click("kind"), F.lit(X.CLICK_CONTENT)).otherwise(F.col("email")).alias("content"))
    if path_exists(spark, log_path):
        records = records.join(_stored_ids(spark, log_path, schemas.EVENT_LOG, records), "event_id", "left_anti")
    append_event_log(records, log_path)
    return read_event_log_folder(spark, log_path)


def live_event_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture clean log records from the tracking requests into a new log folder."""
    ensure_utc(spark)
    root = scratch_path(spark, "live_event_capture")
    requests = read_table(spark, tables_dir, "requests")
    return capture_requests(spark, requests, f"{root}/event_log", f"{root}/quarantine")


def append_event_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the whole event log as one batch to an empty log folder and read it back."""
    ensure_utc(spark)
    path = scratch_path(spark, "event_log")
    append_event_log(read_table(spark, tables_dir, "event_log"), path)
    return read_event_log_folder(spark, path)


# Admin tiles and dashboard listings.

def admin_counter_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The admin tiles from the event log: clicks, submissions and their ratio per tag."""
    ensure_utc(spark)
    return quality.log_interest_by_name(read_table(spark, tables_dir, "event_log"))


def dashboard_listing_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both dashboard listings from each source's latest good poll."""
    ensure_utc(spark)
    return snapshots.dashboard_listing(read_table(spark, tables_dir, "snapshots"))


# Stored counters.

def import_counters(spark: SparkSession, stores: DataFrame, counters: DataFrame, counters_out: str) -> DataFrame:
    """Initialise the counters, store them at ``counters_out``, and read every store's counts.

    The initialisation is idempotent, so running the job on its own output
    stores the same table and returns the same rows.
    """
    versions.write(C.init_counters(stores, counters), counters_out)
    return C.read_counters(versions.read(spark, counters_out, schemas.COUNTERS))


def stored_counter_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initialise, store and read every browser's counters."""
    ensure_utc(spark)
    path = scratch_path(spark, "counters")
    return import_counters(spark, read_table(spark, tables_dir, "stores"),
                           read_table(spark, tables_dir, "counters"), path)


# Reports written as tables.

FUNNEL_REPORT = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("buy_clicks", T.LongType()),
    T.StructField("email_submissions", T.LongType()),
    T.StructField("conversion_rate", T.DoubleType()),
    T.StructField("visits", T.LongType()),
    T.StructField("sold_out_visits", T.LongType()),
    T.StructField("subscribed_visits", T.LongType()),
])


def experiment_funnel(tracking: DataFrame) -> DataFrame:
    """Per experiment: event counts and rate, visits, and visits ending sold out or subscribed.

    One scan and three aggregates of shrinking size, each with a map-side
    combine: per (experiment, visit, interest event) to drop copies (rows that
    are not clicks or submissions collapse to one per visit), per visit for its
    counts and latest click and submission, and per experiment.  Rows without a
    visit still count as events but not as visits.
    """
    interest = X.is_interest("kind")
    rows = tracking.select("experiment", "visit_id",
                           F.when(interest, F.col("event_id")).alias("_eid"),
                           F.when(interest, F.col("kind")).alias("_kind"),
                           position_key().alias("_pos"))
    events = rows.groupBy("experiment", "visit_id", "_eid", "_kind").agg(F.max("_pos").alias("_pos"))
    visits = events.groupBy("experiment", "visit_id").agg(
        X.count_where(X.is_click("_kind")).alias("_clicks"),
        X.count_where(X.is_submission("_kind")).alias("_subs"),
        F.max(F.when(X.is_click("_kind"), F.col("_pos"))).alias("_last_click"),
        F.max(F.when(X.is_submission("_kind"), F.col("_pos"))).alias("_last_sub"))
    in_visit = F.col("experiment").isNotNull() & F.col("visit_id").isNotNull()
    stage = X.visit_stage("_last_click", "_last_sub")
    per_exp = visits.groupBy("experiment").agg(
        F.sum("_clicks").alias("buy_clicks"),
        F.sum("_subs").alias("email_submissions"),
        X.count_where(in_visit).alias("visits"),
        X.count_where(in_visit & (stage == X.SOLD_OUT)).alias("sold_out_visits"),
        X.count_where(in_visit & (stage == X.SUBSCRIBED)).alias("subscribed_visits"))
    return per_exp.select("experiment", "buy_clicks", "email_submissions",
                          X.rate("email_submissions", "buy_clicks").alias("conversion_rate"),
                          "visits", "sold_out_visits", "subscribed_visits")


def write_funnel_report(spark: SparkSession, tracking: DataFrame, report_path: str) -> DataFrame:
    """Write the funnel report, replacing the previous one, and read it back."""
    versions.write(experiment_funnel(tracking), report_path)
    return versions.read(spark, report_path, FUNNEL_REPORT)


def experiment_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-experiment funnel report and read it back."""
    ensure_utc(spark)
    return write_funnel_report(spark, read_table(spark, tables_dir, "tracking"),
                               scratch_path(spark, "funnel_report"))


NOTICE_LIST = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_ts", T.TimestampType()),
    T.StructField("submissions", T.LongType()),
])
NOTICE_REJECTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("raw_email", T.StringType()),
])


def export_restock_notices(spark: SparkSession, tracking: DataFrame, list_path: str, rejects_path: str) -> DataFrame:
    """Write the notice list partitioned by experiment and the rejects beside it; return the list.

    Both folders must be new.
    """
    accepted, rejected = waitlist.restock_notice_list(tracking)
    with_exact(accepted, "experiment").write.partitionBy("experiment").parquet(list_path)
    rejected.write.parquet(rejects_path)
    return read_partitioned(spark, list_path, NOTICE_LIST, "experiment")


def restock_notice_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the restock notice list (and its rejects) and read the list back."""
    ensure_utc(spark)
    root = scratch_path(spark, "restock_notices")
    return export_restock_notices(spark, read_table(spark, tables_dir, "tracking"),
                                  f"{root}/list", f"{root}/rejects")


# Clean tracking table: load and merge.

CLEAN_TRACKING = T.StructType(schemas.TRACKING.fields + [T.StructField(DAY, T.DateType())])


def _arriving(rows: DataFrame, *more: Column) -> tuple:
    """How many ``rows`` each day has, which events have very many copies, and ``more`` aggregates, in one narrow scan."""
    top = lambda column, most: F.expr(f"approx_top_k({column}, {most}, {TRACKED_IDS})")
    days, ids, *rest = rows.agg(top(DAY, TRACKED_IDS), top("event_id", LISTED_IDS), *more).first()
    return Counter({d["item"]: d["count"] for d in days or []}), [i["item"] for i in ids or [] if i["count"] > MANY_COPIES], *rest


def _day_sizes(rows: DataFrame) -> Counter:
    """How many ``rows`` each day has."""
    return Counter(dict(rows.groupBy(DAY).count().collect()))


def _write_days(rows: DataFrame, sizes: Counter, copied: list[int], table_path: str, replaced: Collection[str] | None = None,
                base: versions.Version | None = None) -> None:
    """Write ``rows``, copies once, as the clean table or as its days ``replaced``.

    The ``sizes`` of the days tell which task gets which days: small ones share a task,
    large ones take several, so tasks get a bounded number of rows, however large the
    table.  Copies share day and id, so they meet in one task, and no other shuffle is
    needed.  Only the events ``copied`` very often are reduced before it, with a map-side
    combine, so they never reach one task whole.
    """
    if copied:
        many = F.coalesce(F.col("event_id").isin(copied), F.lit(False))
        rows = rows.where(~many).unionAll(rows.where(many).distinct())
    plan, tasks, room = [], 0, 0
    for day in sorted(sizes or [None], key=lambda day: (day is not None, day)):
        parts = max(1, -(-sizes[day] // ROWS_PER_TASK))
        if sizes[day] > room:
            tasks += parts
            room = ROWS_PER_TASK if parts == 1 else sizes[day]
        room -= sizes[day]
        plan.append(f"({f"date '{day}'" if day else "cast(null as date)"}, {tasks - parts}, {parts})")
    plan = rows.sparkSession.sql(f"select * from values {', '.join(plan)} as plan(_of, _first, _parts)")
    dealt = F.broadcast(plan).join(rows, F.col("_of").eqNullSafe(F.col(DAY)), "right").select(
        *rows.columns, F.expr("cast(_first + pmod(xxhash64(event_id), _parts) as int)").alias("_task"))
    dealt = dealt.repartitionById(max(tasks, 1), "_task").distinct().drop("_task")
    versions.write(dealt.sortWithinPartitions(DAY, "event_id"), table_path, DAY, replaced, base)


def load_clean_tracking(spark: SparkSession, tracking: DataFrame, table_path: str) -> DataFrame:
    """Write one row per event, partitioned by UTC day of ``ts``, and read it back.

    The table is a versioned one (:mod:`demandlens.sources.versions`).
    """
    rows = tracking.select(schemas.TRACKING.fieldNames()).withColumn(DAY, F.to_date("ts"))
    _write_days(rows, *_arriving(rows), table_path)
    return read_clean_tracking(spark, table_path)


def read_clean_tracking(spark: SparkSession, table_path: str) -> DataFrame:
    """The current rows of the clean tracking table."""
    return versions.read(spark, table_path, CLEAN_TRACKING).select(schemas.TRACKING.fieldNames())


def tracking_dedup_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the clean, day-partitioned tracking table and read it back."""
    ensure_utc(spark)
    return load_clean_tracking(spark, read_table(spark, tables_dir, "tracking"),
                               scratch_path(spark, "clean_tracking"))


def merge_tracking_batch(spark: SparkSession, table_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of tracking rows into the clean table, keyed on ``event_id``.

    A key already stored is replaced, a new key inserted; applying the same
    batch again changes nothing.  Ids and row hashes tell which rows of the batch the
    table doesn't hold yet.  Only the days of these rows, and of the stored rows that
    they replace, are written again, beside the old ones, and come into force by a
    single switch.  The list of these days is partition metadata, bounded by the number
    of days, and is what lets the read of the stored rows prune every other day.
    ``batch`` is read more than once, so it must give the same rows each time.
    """
    columns = schemas.TRACKING.fieldNames()
    incoming = batch.select(columns).withColumn(DAY, F.to_date("ts"))
    base = versions.current(spark, table_path)
    stored = versions.read(spark, table_path, CLEAN_TRACKING, base)
    # A hash skips nulls, so it also covers where they are.
    content = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    # Only files whose ids overlap the batch's are read for the stored keys.
    sizes, copied, lowest, highest = _arriving(incoming, F.min("event_id"), F.max("event_id"))
    held = stored.where(F.col("event_id").between(lowest, highest)).select(
        "event_id", F.col(DAY).alias("_old_day"), content.alias("_old"))
    with passing(spark):
        changed = settle(incoming.select("event_id", DAY, content.alias("_new")).join(held, "event_id", "left")
                         .where(~F.col("_new").eqNullSafe(F.col("_old"))).select("event_id", DAY, "_old_day"), "changed")
        replaced = changed.where("_old_day is not null")
        found = changed.select(DAY, F.lit(False)).union(replaced.select("_old_day", F.lit(True))).distinct().collect()
        days = {day for day, _ in found}
        if days:
            touched = F.col(DAY).isin(list(days))
            kept = stored.where(touched)
            sizes = _day_sizes(kept) + Counter({day: sizes[day] for day in days})
            if any(old for _, old in found):
                kept = kept.join(replaced.select("event_id"), "event_id", "left_anti")
            _write_days(kept.unionByName(incoming.where(touched)), sizes, copied, table_path, {f"{DAY}={d}" for d in days}, base)
    return read_clean_tracking(spark, table_path)


# People: the visitor report, and erasure of addresses.

VISITOR_REPORT = T.StructType([
    T.StructField("experiment", T.StringType()),
    *[T.StructField(c, T.LongType()) for c in ("visitors", "clicked_visitors", "subscribed_visitors")],
    T.StructField("visitor_conversion_rate", T.DoubleType()),
    T.StructField("unidentified_clicks", T.LongType()),
])


def write_visitor_report(spark: SparkSession, tracking: DataFrame, visits: DataFrame, report_path: str) -> DataFrame:
    """Write the report of visitors, replacing the previous one, and read it back."""
    versions.write(people.visitor_funnel(tracking, visits), report_path)
    return versions.read(spark, report_path, VISITOR_REPORT)


def visitor_funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the per-experiment report of visitors and read it back."""
    ensure_utc(spark)
    return write_visitor_report(spark, read_table(spark, tables_dir, "tracking"), read_table(spark, tables_dir, "visits"),
                                scratch_path(spark, "visitor_report"))


def erase_addresses(spark: SparkSession, table_path: str, requests: DataFrame) -> DataFrame:
    """Null the addresses in ``requests(email)`` wherever the clean tracking table holds them.

    No event is lost, so counts stay the same.  Only days with such an address are
    written again, without it, and come into force by a single switch; running it again
    changes nothing.  The old files are left for readers that started earlier, and the
    addresses with them: call ``versions.remove_superseded`` when those have finished,
    and delete the folders of earlier runs that it returns.
    """
    wanted = requests.select(X.address_key("email").alias("_key")).where("_key != ''").distinct()
    base = versions.current(spark, table_path)
    stored = versions.read(spark, table_path, CLEAN_TRACKING, base)
    keyed = stored.withColumn("_key", X.address_key("email"))
    days = [r[DAY] for r in keyed.where("email is not null").join(wanted, "_key", "left_semi")
            .select(DAY).distinct().collect()]
    if days:
        touched = keyed.where(F.col(DAY).isin(days))
        # Only rows with an address are compared with the requests.
        marked = touched.where("email is not null").join(wanted.withColumn("_erase", F.lit(True)), "_key", "left")
        kept = marked.withColumn("email", F.when(F.col("_erase").isNull(), F.col("email")))
        columns = CLEAN_TRACKING.fieldNames()
        _write_days(touched.where("email is null").select(columns).unionAll(kept.select(columns)), _day_sizes(touched), [],
                    table_path, {f"{DAY}={d}" for d in days}, base)
    return read_clean_tracking(spark, table_path)


# The remote logger's raw lines.

def import_json_log(spark: SparkSession, lines_path: str, log_path: str, quarantine_path: str) -> DataFrame:
    """Add the records in a folder of JSON lines to a log table; keep unreadable lines aside.

    A line must be one complete JSON object.  Records that the table already holds
    and lines already in quarantine aren't added again.
    """
    fixed = T.ArrayType(schemas.EVENT_LOG)
    lines = spark.read.option("lineSep", "\n").text(lines_path)
    parsed = F.from_json(F.concat(F.lit("["), X.json_field_text("value"), F.lit("]")), fixed,
                         {"allowSingleQuotes": "false", "timestampFormat": JSON_TIMESTAMP})
    row = F.get("_rows", F.lit(0))
    readable = F.coalesce((F.size("_rows") == 1) & row.isNotNull() & F.col("value").rlike(r"\A\s*\{"), F.lit(False))
    read = lines.select("value", parsed.alias("_rows")).select(
        readable.alias("_readable"), F.when(readable, row).alias("_row"), F.when(~readable, F.col("value")).alias("value"))
    with passing(spark):
        # Parsing costs most, so each line is parsed once for both tables.
        arrived = settle(distinct_events(read.select("_readable", "_row.*", "value")), "lines", by="_readable")
        records = arrived.where("_readable").select(schemas.EVENT_LOG.fieldNames())
        unreadable = arrived.where("not _readable").select("value")
        if path_exists(spark, log_path):
            records = records.join(_stored_ids(spark, log_path, schemas.EVENT_LOG, records), "event_id",
                                   "left_anti").select(schemas.EVENT_LOG.fieldNames())
        if path_exists(spark, quarantine_path):
            unreadable = unreadable.join(spark.read.schema("value string").parquet(quarantine_path), "value", "left_anti")
        unreadable.write.mode("append").parquet(quarantine_path)
        records.write.mode("append").options(**ID_FILTERS).parquet(log_path)
    return read_folder(spark, log_path, schemas.EVENT_LOG)


# Expected results as SQL (DuckDB, over views named after the feeds): what the
# jobs above store; the tests compare the jobs with them.

def _capture_sql() -> str:
    from demandlens.operators.ingest import _BODY_EMAIL_SQL, clean_email_sql, valid_email_sql
    return f"""
WITH r AS (SELECT DISTINCT event_id, ts, experiment, visit_id, path, status, body FROM requests
           WHERE status BETWEEN 200 AND 299 AND path IN ('/api/track/buy', '/api/track/email')),
e AS (SELECT *, {clean_email_sql(_BODY_EMAIL_SQL)} AS address FROM r)
SELECT event_id, ts, visit_id, experiment AS name,
       CASE WHEN path = '/api/track/buy' THEN 'clicked buy' ELSE address END AS content
FROM e
WHERE path = '/api/track/buy' OR (address IS NOT NULL AND address <> '' AND {valid_email_sql('address')})
"""


LIVE_EVENT_CAPTURE_SQL = _capture_sql()

APPEND_EVENT_LOG_SQL = "SELECT event_id, ts, visit_id, name, content FROM event_log"


def _import_sql() -> str:
    from demandlens.operators.counters import INIT_COUNTERS_SQL, _stored_count_sql
    return f"""
WITH c AS ({INIT_COUNTERS_SQL}),
s AS (SELECT store_id, max(value) FILTER (WHERE key = 'buyClicksCount') AS b,
             max(value) FILTER (WHERE key = 'emailSubmissionsCount') AS e FROM c GROUP BY store_id)
SELECT store_id, {_stored_count_sql('b')} AS buy_clicks, {_stored_count_sql('e')} AS email_submissions FROM s
"""


STORED_COUNTER_IMPORT_SQL = _import_sql()


def _funnel_sql() -> str:
    from demandlens.operators.funnel import VISIT_STAGE_SQL
    from demandlens.operators.interest import CONVERSION_RATE_SQL
    return f"""
WITH c AS ({CONVERSION_RATE_SQL}),
s AS ({VISIT_STAGE_SQL}),
v AS (SELECT experiment, count(*) AS visits, count(*) FILTER (WHERE stage = 'sold_out') AS sold_out_visits,
             count(*) FILTER (WHERE stage = 'subscribed') AS subscribed_visits FROM s GROUP BY experiment)
SELECT c.experiment, c.buy_clicks, c.email_submissions, c.conversion_rate,
       coalesce(v.visits, 0) AS visits, coalesce(v.sold_out_visits, 0) AS sold_out_visits,
       coalesce(v.subscribed_visits, 0) AS subscribed_visits
FROM c LEFT JOIN v ON v.experiment = c.experiment
"""


EXPERIMENT_FUNNEL_REPORT_SQL = _funnel_sql()

CLEAN_TRACKING_SQL = """
SELECT DISTINCT event_id, ts, experiment, visit_id, kind, product_id, email, delta FROM tracking
"""
