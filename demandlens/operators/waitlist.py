"""Who to notify when the product is back: waitlists built from submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions import expressions as X
from demandlens.operators.events import VISIT, distinct_events, in_visit
from demandlens.operators.ingest import validate_emails


def _submissions(tracking: DataFrame, columns: list[str], distinct: bool = True) -> DataFrame:
    rows = tracking.where(X.is_submission("kind")).select(*dict.fromkeys(["event_id", *columns]))
    return distinct_events(rows) if distinct else rows


def restock_waitlist(tracking: DataFrame) -> DataFrame:
    """One row per experiment and address as typed, with the first time and the number of submissions."""
    rows = _submissions(tracking, ["experiment", "email", "ts"])
    return rows.groupBy("experiment", "email").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("submissions"))


def restock_notice_list(tracking: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The notice list of valid cleaned addresses per experiment, and the rejected submissions.

    The list has one row per experiment and cleaned address (case kept) with the
    first submission time and the count; rejects keep ``event_id``, the
    experiment and the raw address.
    """
    rows = _submissions(tracking, ["experiment", "email", "ts"]).where(F.col("experiment").isNotNull())
    flagged = validate_emails(rows.withColumn("raw_email", F.col("email")), "email")
    accepted = flagged.where(F.col("email_valid")).groupBy("experiment", "email").agg(
        F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("submissions"))
    rejected = flagged.where(~F.col("email_valid")).select("event_id", "experiment", "raw_email")
    return accepted, rejected


def repeat_subscribers(tracking: DataFrame) -> DataFrame:
    """Cleaned addresses submitted in at least two distinct visits.

    Submissions are first reduced to one row per address and visit, so the
    second aggregate counts visits without a distinct count; an address reused
    by an automated visit is absorbed by the map-side combine.
    """
    rows = in_visit(_submissions(tracking, [*VISIT, "email", "ts"]))
    rows = rows.withColumn("email", X.clean_email("email")).where(
        F.col("email").isNotNull() & (F.col("email") != ""))
    per_visit = rows.groupBy("email", *VISIT).agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    per_email = per_visit.groupBy("email").agg(
        F.count(F.lit(1)).alias("visits"), F.sum("n").alias("submissions"),
        F.min("lo").alias("first_ts"), F.max("hi").alias("last_ts"))
    return per_email.where(F.col("visits") >= 2)


# Expected results as SQL (DuckDB, over views named after the feeds): what the
# queries above return; the tests compare the operators with them.

RESTOCK_WAITLIST_SQL = """
WITH s AS (SELECT DISTINCT event_id, experiment, email, ts FROM tracking WHERE kind = 'email_submission')
SELECT experiment, email, min(ts) AS first_ts, count(*) AS submissions FROM s GROUP BY ALL
"""


def _cleaned_submissions_sql() -> str:
    from demandlens.operators.ingest import clean_email_sql
    return f"""SELECT DISTINCT event_id, experiment, visit_id, ts, email AS raw_email,
         {clean_email_sql('email')} AS email
       FROM tracking WHERE kind = 'email_submission'"""


def _restock_notice_sql() -> str:
    from demandlens.operators.ingest import valid_email_sql
    return f"""
WITH s AS ({_cleaned_submissions_sql()})
SELECT experiment, email, min(ts) AS first_ts, count(*) AS submissions FROM s
WHERE experiment IS NOT NULL AND email IS NOT NULL AND email <> '' AND {valid_email_sql('email')}
GROUP BY ALL
"""


RESTOCK_NOTICE_SQL = _restock_notice_sql()

REPEAT_SUBSCRIBERS_SQL = f"""
WITH s AS ({_cleaned_submissions_sql()})
SELECT email, count(DISTINCT (experiment, visit_id)) AS visits, count(*) AS submissions,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM s WHERE experiment IS NOT NULL AND visit_id IS NOT NULL AND email IS NOT NULL AND email <> ''
GROUP BY email HAVING count(DISTINCT (experiment, visit_id)) >= 2
"""
