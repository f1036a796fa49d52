"""The write path: requests to tracking events, events to log records, and back.

All of these are narrow, row-wise steps (one stage on the executors) apart from
the deduplication on ``event_id`` and the broadcast dictionary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions import expressions as X
from demandlens.operators.events import distinct_events

UNKNOWN = "unknown"


def encode_event_log(tracking: DataFrame, distinct: bool = True) -> DataFrame:
    """Log records for clicks and submissions: ``clicked buy`` or the address as typed."""
    rows = tracking.where(X.is_interest("kind"))
    rows = rows.select("event_id", "ts", "visit_id", F.col("experiment").alias("name"),
                       F.when(X.is_click("kind"), F.lit(X.CLICK_CONTENT)).otherwise(F.col("email")).alias("content"))
    return distinct_events(rows) if distinct else rows


def classify_content(content: str | F.Column = "content") -> F.Column:
    """buy_click for exactly ``clicked buy``, email_submission for a valid address, else unknown."""
    c = X.col_(content)
    return (F.when(c == F.lit(X.CLICK_CONTENT), F.lit(X.BUY_CLICK))
            .when(X.is_valid_email(c), F.lit(X.EMAIL_SUBMISSION))
            .otherwise(F.lit(UNKNOWN)))


def decode_event_log(log: DataFrame, distinct: bool = True) -> DataFrame:
    """Classify log records as buy clicks, email submissions or unknown."""
    rows = distinct_events(log) if distinct else log
    kind = classify_content("content")
    return rows.select("event_id", "ts", "visit_id", F.col("name").alias("experiment"), kind.alias("kind"),
                       F.when(kind == X.EMAIL_SUBMISSION, F.col("content")).alias("email"))


def validate_emails(df: DataFrame, column: str = "email", required: bool = True,
                    out: str = "email_valid") -> DataFrame:
    """Clean ``column`` as an email field does and add the validity flag ``out``.

    Rows are flagged, never dropped.  With ``required`` an empty or NULL address
    is invalid; otherwise it is valid.
    """
    cleaned = X.clean_email(column)
    df = df.withColumn(column, cleaned)
    empty = F.col(column).isNull() | (F.col(column) == "")
    valid = F.when(empty, F.lit(not required)).otherwise(X.is_valid_email(column))
    return df.withColumn(out, valid)


def submitted_emails(tracking: DataFrame) -> DataFrame:
    """Each distinct submission with its cleaned address and validity flag."""
    rows = distinct_events(tracking.where(X.is_submission("kind")).select("event_id", "email"))
    return validate_emails(rows, "email")


def split_failed_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Acknowledged requests and failed ones, the latter tagged in ``reason``.

    Only a 2xx status succeeds; a NULL status (no response) is a network error,
    anything else an HTTP error.  The two parts cover every input row once.
    """
    tagged = requests.withColumn("_outcome", X.request_outcome("status"))
    ok = tagged.where(F.col("_outcome") == X.OK).drop("_outcome")
    failed = tagged.where(F.col("_outcome") != X.OK).withColumnRenamed("_outcome", "reason")
    return ok, failed


def request_outcomes(requests: DataFrame) -> DataFrame:
    """One row per request with its status and outcome."""
    rows = distinct_events(requests.select("event_id", "status"))
    return rows.select("event_id", "status", X.request_outcome("status").alias("outcome"))


def ingest_track_requests(requests: DataFrame, distinct: bool = True) -> DataFrame:
    """Tracking events from the buy and email tracking requests; other paths are dropped.

    The status is not looked at here (see :func:`split_failed_requests`).  The
    address is the string ``email`` field of a JSON object body, as is.
    """
    rows = requests.where(F.col("path").isin(X.BUY_PATH, X.EMAIL_PATH))
    if distinct:
        rows = distinct_events(rows)
    kind = F.when(F.col("path") == X.BUY_PATH, F.lit(X.BUY_CLICK)).otherwise(F.lit(X.EMAIL_SUBMISSION))
    email = F.when(F.col("path") == X.EMAIL_PATH, X.json_string_field("body", "email"))
    return rows.select("event_id", "ts", "experiment", "visit_id", kind.alias("kind"),
                       F.lit(None).cast("string").alias("product_id"), email.alias("email"))


def remap_with_fallback(df: DataFrame, column: str, lookup: DataFrame, out: str | None = None) -> DataFrame:
    """Replace ``column`` through the ``from_value -> to_value`` dictionary, once.

    A miss, or a ``to_value`` that is NULL or '', keeps the original value; NULL
    stays NULL.  ``from_value`` is unique, so the row count never changes.
    """
    out = out or column
    small = lookup.select(F.col("from_value").alias("_from"), F.col("to_value").alias("_to"))
    small = small.where(F.col("_to").isNotNull() & (F.col("_to") != ""))
    joined = df.join(small, df[column] == small["_from"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_to"), F.col(column))).drop("_from", "_to")


# Expected results as SQL (DuckDB, over views named after the feeds): what the
# queries above return; the tests compare the operators with them.

# The HTML email-input syntax without anchors, for a full-string match.
EMAIL_SQL_PATTERN = ("[a-zA-Z0-9.!#$%&''*+/=?^_`{|}~-]+@[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
                     "(?:\\.[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?)*")


def clean_email_sql(column: str) -> str:
    """DuckDB expression: drop CR and LF, then trim outer ASCII whitespace."""
    return (f"regexp_replace(regexp_replace({column}, '[\\r\\n]', '', 'g'), "
            f"'^[\\t\\n\\f\\r ]+|[\\t\\n\\f\\r ]+$', '', 'g')")


def valid_email_sql(column: str) -> str:
    """DuckDB expression: true when the text is a valid address, false for NULL."""
    return f"coalesce(regexp_full_match({column}, '{EMAIL_SQL_PATTERN}'), false)"


ENCODE_EVENT_LOG_SQL = """
SELECT DISTINCT event_id, ts, visit_id, experiment AS name,
       CASE WHEN kind = 'buy_click' THEN 'clicked buy' ELSE email END AS content
FROM tracking WHERE kind IN ('buy_click', 'email_submission')
"""

DECODE_EVENT_LOG_SQL = f"""
WITH r AS (SELECT DISTINCT event_id, ts, visit_id, name, content FROM event_log),
k AS (SELECT *, CASE WHEN content = 'clicked buy' THEN 'buy_click'
                     WHEN {valid_email_sql('content')} THEN 'email_submission'
                     ELSE 'unknown' END AS kind FROM r)
SELECT event_id, ts, visit_id, name AS experiment, kind,
       CASE WHEN kind = 'email_submission' THEN content END AS email
FROM k
"""

VALIDATE_EMAILS_SQL = f"""
WITH s AS (SELECT DISTINCT event_id, {clean_email_sql('email')} AS email FROM tracking
           WHERE kind = 'email_submission')
SELECT event_id, email, (email IS NOT NULL AND email <> '' AND {valid_email_sql('email')}) AS email_valid
FROM s
"""

SPLIT_FAILED_REQUESTS_SQL = """
SELECT DISTINCT event_id, status,
       CASE WHEN status BETWEEN 200 AND 299 THEN 'ok' WHEN status IS NULL THEN 'network_error'
            ELSE 'http_error' END AS outcome
FROM requests
"""

# The body's string field "email"; NULL for invalid JSON, a non-object or a non-string.
_BODY_EMAIL_SQL = """CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
            AND json_type(body, '$.email') = 'VARCHAR' THEN json_extract_string(body, '$.email') END"""

INGEST_TRACK_REQUESTS_SQL = f"""
SELECT DISTINCT event_id, ts, experiment, visit_id,
       CASE WHEN path = '/api/track/buy' THEN 'buy_click' ELSE 'email_submission' END AS kind,
       CAST(NULL AS VARCHAR) AS product_id,
       CASE WHEN path = '/api/track/email' THEN {_BODY_EMAIL_SQL} END AS email
FROM requests WHERE path IN ('/api/track/buy', '/api/track/email')
"""

REMAP_WITH_FALLBACK_SQL = """
WITH ev AS (SELECT DISTINCT event_id, product_id FROM tracking)
SELECT ev.event_id, ev.product_id,
       CASE WHEN l.to_value IS NOT NULL AND l.to_value <> '' THEN l.to_value ELSE ev.product_id END
         AS mapped_product_id
FROM ev LEFT JOIN lookup l ON l.from_value = ev.product_id
"""
