"""Every query with an expected-result SQL statement agrees with it on the small and the odd tables."""

import pytest

from demandlens.operators import counters, funnel, ingest, interest, people, quality, snapshots, trends, waitlist
from demandlens.plans import batch, jobs
from demandlens.streaming import jobs as streams
from tests.compare import diff

CASES = {
    "interest_counts": (batch.interest_counts, interest.INTEREST_COUNTS_SQL),
    "conversion_rate": (batch.conversion_rate, interest.CONVERSION_RATE_SQL),
    "experiment_ranking": (batch.experiment_ranking, interest.EXPERIMENT_RANKING_SQL),
    "daily_interest": (batch.daily_interest, interest.DAILY_INTEREST_SQL),
    "hourly_interest_series": (batch.hourly_interest_series, interest.HOURLY_INTEREST_SERIES_SQL),
    "cumulative_interest": (batch.cumulative_interest, interest.CUMULATIVE_INTEREST_SQL),
    "top_products_by_clicks": (batch.top_products_by_clicks, interest.TOP_PRODUCTS_BY_CLICKS_SQL),
    "remapped_product_interest": (batch.remapped_product_interest, interest.REMAPPED_PRODUCT_INTEREST_SQL),
    "visit_stage": (batch.visit_stage, funnel.VISIT_STAGE_SQL),
    "visit_stage_summary": (batch.visit_stage_summary, funnel.VISIT_STAGE_SUMMARY_SQL),
    "visit_conversion_rate": (batch.visit_conversion_rate, funnel.VISIT_CONVERSION_RATE_SQL),
    "visit_stage_history": (batch.visit_stage_history, funnel.VISIT_STAGE_HISTORY_SQL),
    "attribute_signups": (batch.attribute_signups, funnel.ATTRIBUTE_SIGNUPS_SQL),
    "unconverted_clicks": (batch.unconverted_clicks, funnel.UNCONVERTED_CLICKS_SQL),
    "signup_delay": (batch.signup_delay, funnel.SIGNUP_DELAY_SQL),
    "waitlist_by_product": (batch.waitlist_by_product, funnel.WAITLIST_BY_PRODUCT_SQL),
    "conversion_rate_by_product": (batch.conversion_rate_by_product, funnel.CONVERSION_RATE_BY_PRODUCT_SQL),
    "double_click_report": (batch.double_click_report, funnel.DOUBLE_CLICK_REPORT_SQL),
    "running_quantity": (batch.running_quantity, funnel.RUNNING_QUANTITY_SQL),
    "quantity_at_click": (batch.quantity_at_click, funnel.QUANTITY_AT_CLICK_SQL),
    "demanded_units_by_product": (batch.demanded_units_by_product, funnel.DEMANDED_UNITS_BY_PRODUCT_SQL),
    "experiment_daily_funnel": (batch.experiment_daily_funnel, funnel.EXPERIMENT_DAILY_FUNNEL_SQL),
    "hot_visit_report": (batch.hot_visit_report, funnel.HOT_VISIT_REPORT_SQL),
    "restock_waitlist": (batch.restock_waitlist, waitlist.RESTOCK_WAITLIST_SQL),
    "repeat_subscribers": (batch.repeat_subscribers, waitlist.REPEAT_SUBSCRIBERS_SQL),
    "encode_event_log": (batch.encode_event_log, ingest.ENCODE_EVENT_LOG_SQL),
    "decode_event_log": (batch.decode_event_log, ingest.DECODE_EVENT_LOG_SQL),
    "validate_emails": (batch.validate_emails, ingest.VALIDATE_EMAILS_SQL),
    "split_failed_requests": (batch.split_failed_requests, ingest.SPLIT_FAILED_REQUESTS_SQL),
    "ingest_track_requests": (batch.ingest_track_requests, ingest.INGEST_TRACK_REQUESTS_SQL),
    "remap_with_fallback": (batch.remap_with_fallback, ingest.REMAP_WITH_FALLBACK_SQL),
    "read_counters": (batch.read_counters, counters.READ_COUNTERS_SQL),
    "init_counters": (batch.init_counters, counters.INIT_COUNTERS_SQL),
    "counter_parse_failures": (batch.counter_parse_failures, counters.COUNTER_PARSE_FAILURES_SQL),
    "counter_totals": (batch.counter_totals, counters.COUNTER_TOTALS_SQL),
    "orphan_counter_stores": (batch.orphan_counter_stores, counters.ORPHAN_COUNTER_STORES_SQL),
    "purchase_click_report": (batch.purchase_click_report, snapshots.PURCHASE_CLICK_REPORT_SQL),
    "email_submission_report": (batch.email_submission_report, snapshots.EMAIL_SUBMISSION_REPORT_SQL),
    "snapshot_poll_health": (batch.snapshot_poll_health, snapshots.SNAPSHOT_POLL_HEALTH_SQL),
    "duplicate_delivery_report": (batch.duplicate_delivery_report, quality.DUPLICATE_DELIVERY_REPORT_SQL),
    "late_arrival_report": (batch.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "request_failure_summary": (batch.request_failure_summary, quality.REQUEST_FAILURE_SUMMARY_SQL),
    "invalid_email_report": (batch.invalid_email_report, quality.INVALID_EMAIL_REPORT_SQL),
    "log_quality_summary": (batch.log_quality_summary, quality.LOG_QUALITY_SUMMARY_SQL),
    "append_event_log": (jobs.append_event_log_job, jobs.APPEND_EVENT_LOG_SQL),
    "live_event_capture": (jobs.live_event_capture, jobs.LIVE_EVENT_CAPTURE_SQL),
    "admin_counter_refresh": (jobs.admin_counter_refresh, quality.ADMIN_COUNTER_REFRESH_SQL),
    "dashboard_listing_refresh": (jobs.dashboard_listing_refresh, snapshots.DASHBOARD_LISTING_SQL),
    "stored_counter_import": (jobs.stored_counter_import, jobs.STORED_COUNTER_IMPORT_SQL),
    "experiment_funnel_report": (jobs.experiment_funnel_report, jobs.EXPERIMENT_FUNNEL_REPORT_SQL),
    "restock_notice_export": (jobs.restock_notice_export, waitlist.RESTOCK_NOTICE_SQL),
    "experiment_significance": (batch.experiment_significance, funnel.EXPERIMENT_SIGNIFICANCE_SQL),
    "experiment_audience_overlap": (batch.experiment_audience_overlap, people.AUDIENCE_OVERLAP_SQL),
    "tracking_path_reconciliation": (batch.tracking_path_reconciliation, quality.PATH_RECONCILIATION_SQL),
    "visitor_funnel_report": (jobs.visitor_funnel_report, people.VISITOR_FUNNEL_SQL),
    "tracking_dedup_load": (jobs.tracking_dedup_load, jobs.CLEAN_TRACKING_SQL),
    "signup_time_curve": (batch.signup_time_curve, trends.SIGNUP_TIME_CURVE_SQL),
    "stream_interest_counts": (streams.stream_interest_counts, interest.INTEREST_COUNTS_SQL),
    "stream_conversion_rate": (streams.stream_conversion_rate, interest.CONVERSION_RATE_SQL),
    "stream_tracking_feed": (streams.stream_tracking_feed, streams.STREAM_TRACKING_FEED_SQL),
    "stream_visit_stage": (streams.stream_visit_stage, funnel.VISIT_STAGE_SQL),
    "stream_restock_waitlist": (streams.stream_restock_waitlist, waitlist.RESTOCK_WAITLIST_SQL),
    "stream_attribute_signups": (streams.stream_attribute_signups, streams.STREAM_ATTRIBUTE_SIGNUPS_SQL),
    "stream_dedup_tracking": (streams.stream_dedup_tracking, jobs.CLEAN_TRACKING_SQL),
    "stream_latest_snapshot": (streams.stream_latest_snapshot, streams.STREAM_LATEST_SNAPSHOT_SQL),
    "stream_double_click_alerts": (streams.stream_double_click_alerts, funnel.DOUBLE_CLICK_REPORT_SQL),
    "event_log_archive_stream": (streams.event_log_archive_stream, ingest.ENCODE_EVENT_LOG_SQL),
    "request_ingest_stream": (streams.request_ingest_stream, streams.REQUEST_INGEST_STREAM_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_matches_expected_sql(spark, data_root, name, tables):
    query, sql = CASES[name]
    tables_dir = f"{data_root}/{tables}"
    problem = diff(query(spark, tables_dir), tables_dir, sql)
    assert problem is None, problem
