"""Dashboard polls: each one carries the whole listing of clicks and submissions.

A poll body is parsed with a fixed schema; a body that is not a JSON object
with both arrays marks the poll failed and never stops the job.  The latest
good poll per source is found by its id first, and only its body is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions import expressions as X
from demandlens.sources import schemas

PURCHASES_LIST = "purchases"
EMAILS_LIST = "emails"


def _parsed(snapshots: DataFrame) -> DataFrame:
    body = F.from_json(F.concat(F.lit("["), X.json_field_text("body"), F.lit("]")), schemas.SNAPSHOT_BODIES,
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return snapshots.select("source_id", "poll_id", "status",
                            F.when(F.size(body) == 1, F.get(body, F.lit(0))).alias("_doc"))


def _texts(array: str, value_field: str) -> F.Column:
    """The listed elements with their two fields as text."""
    field = lambda x, name: X.json_text(F.try_variant_get(x, f"$.{name}", "variant"))
    return F.transform(array, lambda x: F.struct(field(x, "timestamp").alias("timestamp"),
                                                 field(x, value_field).alias(value_field)))


def _ok(parsed: DataFrame) -> F.Column:
    return (F.coalesce(F.col("status").between(200, 299), F.lit(False))
            & F.col("_doc.purchases").isNotNull() & F.col("_doc.emails").isNotNull())


def read_tracking_snapshots(snapshots: DataFrame) -> DataFrame:
    """One row per poll with an ``ok`` flag and, when ok, its two arrays (else NULL)."""
    parsed = _parsed(snapshots.dropDuplicates(["source_id", "poll_id"]))
    ok = _ok(parsed)
    return parsed.select("source_id", "poll_id", ok.alias("ok"),
                         F.when(ok, _texts("_doc.purchases", "productId")).alias("purchases"),
                         F.when(ok, _texts("_doc.emails", "email")).alias("emails"))


def latest_good_snapshot(snapshots: DataFrame, keep_sources_without_ok: bool = True) -> DataFrame:
    """Per source, the ok poll with the highest ``poll_id`` and its arrays.

    A failed poll changes nothing.  A source with no ok poll gets a NULL
    ``poll_id`` and two empty arrays, or no row when ``keep_sources_without_ok``
    is false.  Copies of a poll are equal, so they need no deduplication.
    """
    parsed = _parsed(snapshots)
    best = parsed.groupBy("source_id").agg(F.max(F.when(_ok(parsed), F.col("poll_id"))).alias("_best"))
    won = snapshots.join(best.where("_best is not null"), "source_id").where("poll_id = _best")
    docs = _parsed(won.dropDuplicates(["source_id"])).select(
        "source_id", "poll_id", _texts("_doc.purchases", "productId").alias("purchases"),
        _texts("_doc.emails", "email").alias("emails"))
    if not keep_sources_without_ok:
        return docs
    none = best.where("_best is null").select(
        "source_id", F.lit(None).cast("long").alias("poll_id"),
        F.array().cast("array<struct<timestamp:string,productId:string>>").alias("purchases"),
        F.array().cast("array<struct<timestamp:string,email:string>>").alias("emails"))
    return docs.unionAll(none)


def _listing(latest: DataFrame, array: str, value_field: str, tz: str) -> DataFrame:
    items = latest.select("source_id", F.posexplode(array).alias("pos", "_item"))
    return items.select("source_id", F.col("pos").cast("int").alias("pos"),
                        X.format_us_datetime(X.parse_client_timestamp("_item.timestamp"), tz).alias("date"),
                        F.col(f"_item.{value_field}").alias("value"))


def purchase_click_report(snapshots: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each source's purchase clicks from its latest good poll, with a readable date."""
    latest = latest_good_snapshot(snapshots, keep_sources_without_ok=False)
    return _listing(latest, PURCHASES_LIST, "productId", tz).withColumnRenamed("value", "product_id")


def email_submission_report(snapshots: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each source's email submissions from its latest good poll, with a readable date."""
    latest = latest_good_snapshot(snapshots, keep_sources_without_ok=False)
    return _listing(latest, EMAILS_LIST, "email", tz).withColumnRenamed("value", "email")


def dashboard_listing(snapshots: DataFrame, tz: str = "UTC") -> DataFrame:
    """Both listings of the dashboard in one table, tagged by ``list``."""
    latest = latest_good_snapshot(snapshots, keep_sources_without_ok=False)
    purchases = _listing(latest, PURCHASES_LIST, "productId", tz).withColumn("list", F.lit(PURCHASES_LIST))
    emails = _listing(latest, EMAILS_LIST, "email", tz).withColumn("list", F.lit(EMAILS_LIST))
    return purchases.unionByName(emails).select("source_id", "list", "pos", "date", "value")


def snapshot_poll_health(snapshots: DataFrame) -> DataFrame:
    """Per source: polls, ok and failed polls, the last poll and the last ok poll."""
    parsed = _parsed(snapshots)
    per_poll = parsed.groupBy("source_id", "poll_id").agg(F.max(_ok(parsed)).alias("ok"))
    out = per_poll.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("polls"),
        X.count_where(F.col("ok")).alias("ok_polls"),
        F.max("poll_id").alias("last_poll_id"),
        F.max(F.when(F.col("ok"), F.col("poll_id"))).alias("last_ok_poll_id"))
    return out.select("source_id", "polls", "ok_polls", (F.col("polls") - F.col("ok_polls")).alias("failed_polls"),
                      "last_poll_id", "last_ok_poll_id")


def snapshot_sizes(snapshots: DataFrame) -> DataFrame:
    """Per poll: whether it is ok and the lengths of its two arrays."""
    parsed = _parsed(snapshots)
    ok = _ok(parsed)
    return parsed.select("source_id", "poll_id", ok.alias("ok"),
                         F.when(ok, F.size("_doc.purchases")).alias("purchases_count"),
                         F.when(ok, F.size("_doc.emails")).alias("emails_count"))


# Expected results as SQL (DuckDB, over views named after the feeds): what the
# queries above return; the tests compare the operators with them.

_OK_POLL_SQL = """coalesce(status BETWEEN 200 AND 299 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
       AND json_type(body, '$.purchases') = 'ARRAY' AND json_type(body, '$.emails') = 'ARRAY' ELSE false END, false)"""


def _json_text_sql(doc: str, field: str) -> str:
    """A JSON field as text: strings as is, other values as JSON text, null or absent as NULL."""
    path = f"'$.{field}'"
    return (f"CASE json_type({doc}, {path}) WHEN 'VARCHAR' THEN json_extract_string({doc}, {path}) "
            f"WHEN 'NULL' THEN NULL ELSE json_extract({doc}, {path})::VARCHAR END")


def _display_date_sql(text: str) -> str:
    """Dashboard date of a client timestamp: epoch milliseconds or ISO 8601, shown in UTC."""
    ts = (f"CASE WHEN regexp_full_match({text}, '-?[0-9]{{1,15}}') THEN make_timestamp(({text})::BIGINT * 1000) "
          f"WHEN regexp_matches({text}, '^[+-]?[0-9]{{4,6}}(-|$)') "
          f"THEN timezone('UTC', TRY_CAST({text} AS TIMESTAMPTZ)) END")
    return f"strftime({ts}, '%-m/%-d/%Y, %-I:%M:%S %p')"


_WINNERS_SQL = f"""
polls AS (SELECT DISTINCT source_id, poll_id, status, body FROM snapshots),
win AS (SELECT p.source_id, p.poll_id, p.body FROM polls p
        JOIN (SELECT source_id, max(poll_id) AS poll_id FROM polls WHERE {_OK_POLL_SQL} GROUP BY source_id) m
          ON m.source_id = p.source_id AND m.poll_id = p.poll_id)"""


def _listing_sql(array: str, field: str, out: str) -> str:
    return f"""
SELECT source_id, pos::INTEGER AS pos, {_display_date_sql(_json_text_sql('el', 'timestamp'))} AS date,
       {_json_text_sql('el', field)} AS {out}
FROM (SELECT source_id, generate_subscripts(els, 1) - 1 AS pos, unnest(els) AS el
      FROM (SELECT source_id, json_extract(body, '$.{array}[*]') AS els FROM win))"""


PURCHASE_CLICK_REPORT_SQL = "WITH" + _WINNERS_SQL + _listing_sql("purchases", "productId", "product_id")

EMAIL_SUBMISSION_REPORT_SQL = "WITH" + _WINNERS_SQL + _listing_sql("emails", "email", "email")

DASHBOARD_LISTING_SQL = ("WITH" + _WINNERS_SQL + ", pl AS (" + _listing_sql("purchases", "productId", "value")
                         + "), el AS (" + _listing_sql("emails", "email", "value") + """)
SELECT source_id, 'purchases' AS list, pos, date, value FROM pl
UNION ALL
SELECT source_id, 'emails' AS list, pos, date, value FROM el
""")

SNAPSHOT_POLL_HEALTH_SQL = f"""
WITH p AS (SELECT source_id, poll_id, bool_or({_OK_POLL_SQL}) AS ok FROM snapshots GROUP BY ALL)
SELECT source_id, count(*) AS polls, count(*) FILTER (WHERE ok) AS ok_polls,
       count(*) FILTER (WHERE NOT ok) AS failed_polls, max(poll_id) AS last_poll_id,
       max(poll_id) FILTER (WHERE ok) AS last_ok_poll_id
FROM p GROUP BY source_id
"""
