"""Batch reports over a folder of feed tables.

Every function takes ``(spark, tables_dir)``, reads the feeds it needs from
``<tables_dir>/<name>.parquet`` with their fixed schemas, and returns the
result as a lazy DataFrame.  The session clock is set to UTC first, because
days, hours and displayed times are UTC ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlens.operators import counters as C
from demandlens.operators import funnel, ingest, interest, people, quality, sketches, snapshots, trends, waitlist
from demandlens.session import ensure_utc
from demandlens.sources.tables import read_table


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, name)


# Interest counters.

def interest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total buy clicks and email submissions (one row, even on no input)."""
    return interest.interest_counts(_read(spark, tables_dir, "tracking"))


def conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks, submissions and submissions per click, per experiment (the flagship report)."""
    return interest.conversion_rate(_read(spark, tables_dir, "tracking"), ["experiment"])


def experiment_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Experiments with a click ranked by conversion rate; equal rates share a rank."""
    return interest.experiment_ranking(_read(spark, tables_dir, "tracking"))


def daily_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks and submissions per UTC day of ``ts`` and experiment; late rows count on their own day."""
    return interest.daily_interest(_read(spark, tables_dir, "tracking"))


def hourly_interest_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A gap-free hourly series per experiment from its first to its last interest hour."""
    return interest.hourly_interest_series(_read(spark, tables_dir, "tracking"))


def cumulative_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals per experiment over the days it has interest, with the running rate."""
    return interest.cumulative_interest(_read(spark, tables_dir, "tracking"))


def top_products_by_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` most-clicked products per experiment; ties by product_id in byte order."""
    return interest.top_products_by_clicks(_read(spark, tables_dir, "tracking"))


def remapped_product_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buy clicks per experiment and current product, legacy codes renamed once through ``lookup``."""
    return interest.remapped_product_interest(_read(spark, tables_dir, "tracking"),
                                              _read(spark, tables_dir, "lookup"))


def approx_distinct_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visits per experiment."""
    return sketches.approx_distinct_visits(_read(spark, tables_dir, "tracking"))


def approx_distinct_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct submitted addresses (as typed) per experiment."""
    return sketches.approx_distinct_subscribers(_read(spark, tables_dir, "tracking"))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least ``support`` of all clicks that carry a product."""
    return sketches.approx_top_products(_read(spark, tables_dir, "tracking"))


# The visit funnel.

def visit_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit's final stage; every visit with any event gets a row."""
    return funnel.visit_stage(_read(spark, tables_dir, "tracking"))


def visit_stage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of visits per experiment and final stage."""
    return funnel.visit_stage_summary(_read(spark, tables_dir, "tracking"))


def visit_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of clicking visits that left an email after their first click."""
    return funnel.visit_conversion_rate(_read(spark, tables_dir, "tracking"))


def visit_stage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stage of a visit right after each of its clicks and submissions."""
    return funnel.visit_stage_history(_read(spark, tables_dir, "tracking"))


def attribute_signups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give each submission in a visit the latest earlier click of that visit (as-of join)."""
    return funnel.attribute_signups(_read(spark, tables_dir, "tracking"))


def unconverted_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks in a visit that no submission is attributed to."""
    return funnel.unconverted_clicks(_read(spark, tables_dir, "tracking"))


def signup_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from the attributed click to each attributed submission, with fractions."""
    return funnel.signup_delay(_read(spark, tables_dir, "tracking"))


def signup_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the click-to-signup delay per experiment."""
    return funnel.signup_delay_percentiles(_read(spark, tables_dir, "tracking"))


def waitlist_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product, the addresses whose submission follows a click on it."""
    return funnel.waitlist_by_product(_read(spark, tables_dir, "tracking"))


def conversion_rate_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clicked product: clicks in visits, submissions attributed to them, and the ratio."""
    return funnel.conversion_rate_by_product(_read(spark, tables_dir, "tracking"))


def double_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks that follow the previous click of their visit within ``window_ms``."""
    return funnel.double_click_report(_read(spark, tables_dir, "tracking"))


def running_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stepper quantity after each +1/-1 step of a visit: starts at 1, never below 1."""
    return funnel.running_quantity(_read(spark, tables_dir, "tracking"))


def quantity_at_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quantity selected when each buy click happened."""
    return funnel.quantity_at_click(_read(spark, tables_dir, "tracking"))


def demanded_units_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units visitors tried to buy per experiment and product, from the quantity at each click."""
    return funnel.demanded_units_by_product(_read(spark, tables_dir, "tracking"))


def experiment_daily_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment and UTC day of a visit's first event: visits, clicking and subscribed visits."""
    return funnel.experiment_daily_funnel(_read(spark, tables_dir, "tracking"))


def visit_duration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment: how long visits take from their first event to the first click and submission."""
    return funnel.visit_duration_report(_read(spark, tables_dir, "tracking"))


def hot_visit_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits with more than ``min_events`` events, likely automated, and their share of interest."""
    return funnel.hot_visit_report(_read(spark, tables_dir, "tracking"))


# Waitlists.

def restock_waitlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per experiment and address as typed, with the first time and the number of submissions."""
    return waitlist.restock_waitlist(_read(spark, tables_dir, "tracking"))


def repeat_subscribers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned addresses submitted in at least two distinct visits."""
    return waitlist.repeat_subscribers(_read(spark, tables_dir, "tracking"))


# Ingest and log records.

def encode_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records for clicks and submissions: ``clicked buy`` or the address as typed."""
    return ingest.encode_event_log(_read(spark, tables_dir, "tracking"))


def decode_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify log records as buy clicks, email submissions or unknown."""
    return ingest.decode_event_log(_read(spark, tables_dir, "event_log"))


def validate_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct submission with its cleaned address and validity flag."""
    return ingest.submitted_emails(_read(spark, tables_dir, "tracking"))


def split_failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request with its status and outcome."""
    return ingest.request_outcomes(_read(spark, tables_dir, "requests"))


def ingest_track_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracking events from the buy and email tracking requests; other paths are dropped."""
    return ingest.ingest_track_requests(_read(spark, tables_dir, "requests"))


def remap_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's product id and its replacement through the rename dictionary."""
    from demandlens.operators.events import distinct_events
    events = distinct_events(_read(spark, tables_dir, "tracking").select("event_id", "product_id"))
    mapped = ingest.remap_with_fallback(events, "product_id", _read(spark, tables_dir, "lookup"),
                                        out="mapped_product_id")
    return mapped.select("event_id", "product_id", "mapped_product_id")


# Stored counters.

def read_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per store with both counters as integers; missing, NULL or '' is 0."""
    return C.read_counters(_read(spark, tables_dir, "counters"))


def init_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every store's counters after setting missing or empty ones to '0'."""
    return C.init_counters(_read(spark, tables_dir, "stores"), _read(spark, tables_dir, "counters"))


def counter_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored click and submission counters that are present but not a number."""
    return C.counter_parse_failures(_read(spark, tables_dir, "counters"))


def counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One overall tile: stores, summed clicks and submissions, and unreadable values."""
    return C.counter_totals(_read(spark, tables_dir, "counters"))


def orphan_counter_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores that have counters but are missing from ``stores``, with their number of rows."""
    return C.orphan_counter_stores(_read(spark, tables_dir, "stores"), _read(spark, tables_dir, "counters"))


# Dashboard polls.

def read_tracking_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per poll with an ``ok`` flag and, when ok, its two arrays (else NULL)."""
    return snapshots.read_tracking_snapshots(_read(spark, tables_dir, "snapshots"))


def latest_good_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the ok poll with the highest ``poll_id`` and its arrays."""
    return snapshots.latest_good_snapshot(_read(spark, tables_dir, "snapshots"))


def purchase_click_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's purchase clicks from its latest good poll, with a readable date."""
    return snapshots.purchase_click_report(_read(spark, tables_dir, "snapshots"))


def email_submission_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's email submissions from its latest good poll, with a readable date."""
    return snapshots.email_submission_report(_read(spark, tables_dir, "snapshots"))


def snapshot_poll_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: polls, ok and failed polls, the last poll and the last ok poll."""
    return snapshots.snapshot_poll_health(_read(spark, tables_dir, "snapshots"))


# Quality reports.

def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of ``ts``: rows, distinct events and redelivered copies."""
    return quality.duplicate_delivery_report(_read(spark, tables_dir, "tracking"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events stamped long before an event that arrived earlier (has a smaller id)."""
    return quality.late_arrival_report(_read(spark, tables_dir, "tracking"))


def request_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC day and exact path, split by outcome."""
    return quality.request_failure_summary(_read(spark, tables_dir, "requests"))


def invalid_email_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per experiment: submissions whose cleaned address is valid, empty or malformed."""
    return quality.invalid_email_report(_read(spark, tables_dir, "tracking"))


def log_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log tag: rows, distinct records and how the records classify."""
    return quality.log_quality_summary(_read(spark, tables_dir, "event_log"))


def experiment_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each experiment's conversion differs from that of the others by more than chance."""
    return funnel.experiment_significance(_read(spark, tables_dir, "tracking"))


def experiment_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of experiments that attract the same visitors."""
    return people.audience_overlap(_read(spark, tables_dir, "tracking"), _read(spark, tables_dir, "visits"))


def tracking_path_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks and submissions by tracking path, and whether they agree."""
    return quality.path_reconciliation(_read(spark, tables_dir, "tracking"), _read(spark, tables_dir, "event_log"),
                                       _read(spark, tables_dir, "requests"))


# Trends.

def signup_time_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long after their first click visits still sign up, recent visits not counted as lost."""
    return trends.signup_time_curve(_read(spark, tables_dir, "tracking"))


def link_visits_to_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit with the person behind it, found by shared browsers and addresses."""
    return people.link_visits(_read(spark, tables_dir, "tracking"), _read(spark, tables_dir, "visits"))
