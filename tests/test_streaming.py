"""Streams equal the batch answers, across micro-batches and a restart from the checkpoint."""

import tempfile

import pytest
from pyspark.sql import functions as F

from demandlens.operators import funnel, ingest, interest, waitlist
from demandlens.sources import schemas, versions
from demandlens.sources.tables import path_exists
from demandlens.streaming import jobs as streams
from demandlens.streaming import sinks


@pytest.fixture(scope="module")
def split_feed(spark, sf_small):
    """The small tracking feed cut into 6 files, copies and late rows spread over them."""
    root = tempfile.mkdtemp(prefix="feed-")
    tracking = spark.read.schema(schemas.TRACKING).parquet(f"{sf_small}/tracking.parquet")
    parts = tracking.withColumn("_part", (F.abs(F.hash("event_id", "experiment")) % 6))
    for i in range(6):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{root}/part{i}")
    return root, tracking


def _run_in_two_halves(spark, split_feed, start):
    """Run over files 0-2, stop, then restart from the same checkpoint over all six."""
    root, tracking = split_feed
    work = tempfile.mkdtemp(prefix="stream-")
    feed = f"{work}/feed"
    for half in (range(0, 3), range(3, 6)):
        for i in half:
            spark.read.parquet(f"{root}/part{i}").write.mode("append").parquet(feed)
        stream = spark.readStream.schema(schemas.TRACKING).option("maxFilesPerTrigger", "2").parquet(feed)
        sinks.run(start(stream, f"{work}/out", f"{work}/checkpoint"))
    return work, tracking


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def _same(a, b):
    ra = sorted((tuple(r) for r in a.collect()), key=_key)
    rb = sorted((tuple(r) for r in b.collect()), key=_key)
    assert ra == rb


def test_interest_counts_survive_restart(spark, split_feed):
    work, tracking = _run_in_two_halves(spark, split_feed, streams.start_interest_counts)
    _same(versions.read(spark, f"{work}/out"), interest.interest_counts(tracking))


def test_conversion_rate_survives_restart(spark, split_feed):
    work, tracking = _run_in_two_halves(spark, split_feed, streams.start_conversion_rate)
    _same(versions.read(spark, f"{work}/out").select("experiment", "buy_clicks", "email_submissions"),
          interest.conversion_rate(tracking).select("experiment", "buy_clicks", "email_submissions"))


def test_visit_stage_survives_restart(spark, split_feed):
    work, tracking = _run_in_two_halves(spark, split_feed, streams.start_visit_stage)
    _same(sinks.latest_rows(spark, f"{work}/out", ["experiment", "visit_id"], ["stage"]),
          funnel.visit_stage(tracking))


def test_waitlist_survives_restart(spark, split_feed):
    work, tracking = _run_in_two_halves(spark, split_feed, streams.start_restock_waitlist)
    _same(sinks.latest_rows(spark, f"{work}/out", ["experiment", "email"], ["first_ts", "submissions"]),
          waitlist.restock_waitlist(tracking))


def test_archive_is_exactly_once(spark, split_feed):
    work, tracking = _run_in_two_halves(spark, split_feed, streams.start_event_log_archive)
    out = spark.read.schema(schemas.EVENT_LOG).parquet(f"{work}/out")
    assert out.count() == out.select("event_id").distinct().count()
    _same(out.select(schemas.EVENT_LOG.fieldNames()), ingest.encode_event_log(tracking))


def test_dedup_emits_each_event_once(spark, split_feed):
    work, tracking = _run_in_two_halves(spark, split_feed, streams.start_dedup_tracking)
    _same(spark.read.parquet(f"{work}/out").select(schemas.TRACKING.fieldNames()), tracking.distinct())


def test_attribution_survives_restart(spark, split_feed):
    work, tracking = _run_in_two_halves(spark, split_feed, streams.start_attribute_signups)
    _same(streams.attributed_signups(spark, f"{work}/out"),
          funnel.attribute_signups(tracking).select("event_id", "click_id", "product_id"))


def test_running_quantity_is_revised_by_late_steps(spark, split_feed):
    def start(stream, out, checkpoint):
        if path_exists(spark, out):
            sinks.compact_changes(spark, f"{out}/{streams.SLICES}", streams.SLICE_KEYS, stopped=True)
        return streams.start_running_quantity(stream, out, checkpoint)
    work, tracking = _run_in_two_halves(spark, split_feed, start)
    _same(streams.running_quantities(spark, f"{work}/out"), funnel.running_quantity(tracking))


def test_hourly_counts_lose_no_event(spark, split_feed):
    work, tracking = _run_in_two_halves(spark, split_feed, streams.start_windowed_interest)
    events = tracking.where(F.col("kind").isin("buy_click", "email_submission")).distinct()
    want = events.groupBy("experiment", F.date_trunc("hour", "ts").alias("window_start")).agg(
        F.count_if(F.col("kind") == "buy_click"), F.count_if(F.col("kind") == "email_submission"))
    _same(sinks.latest_rows(spark, f"{work}/out", ["experiment", "window_start"], ["buy_clicks", "email_submissions"]),
          want)


def test_a_late_event_costs_no_more_than_its_own_slice(spark, split_feed):
    """One late made-up click after the whole feed: a single slice is written again."""
    from tests.rows import tracking_df, tracking_rows
    work, tracking = _run_in_two_halves(spark, split_feed, streams.start_attribute_signups)
    visit = tracking.where("kind = 'email_submission' and visit_id is not null and experiment is not null").first()
    late = tracking_df(spark, tracking_rows([(-5, 0, visit.experiment, visit.visit_id, "buy_click", "p", None, None)]))
    late.write.mode("append").parquet(f"{work}/feed")
    stream = spark.readStream.schema(schemas.TRACKING).parquet(f"{work}/feed")
    sinks.run(streams.start_attribute_signups(stream, f"{work}/out", f"{work}/checkpoint"))
    log = sinks.read_changes(spark, f"{work}/out/{streams.SLICES}")
    newest = log.agg(F.max("batch_id")).first()[0]
    assert log.where(F.col("batch_id") == newest).count() == 1
    _same(streams.attributed_signups(spark, f"{work}/out"),
          funnel.attribute_signups(tracking.unionAll(late)).select("event_id", "click_id", "product_id"))


def test_feed_survives_restart(spark, split_feed):
    work, tracking = _run_in_two_halves(spark, split_feed, streams.start_tracking_feed)
    got = spark.read.parquet(f"{work}/out").select("event_id", "kind")
    _same(got, tracking.where(F.col("kind").isin("buy_click", "email_submission")).select("event_id", "kind"))


def test_compaction_keeps_the_current_result_and_the_stream_goes_on(spark, split_feed):
    root, tracking = split_feed
    work = tempfile.mkdtemp(prefix="compact-")
    keys = ["experiment", "visit_id"]
    for i in range(6):
        spark.read.parquet(f"{root}/part{i}").write.mode("append").parquet(f"{work}/feed")
        stream = spark.readStream.schema(schemas.TRACKING).parquet(f"{work}/feed")
        sinks.run(streams.start_visit_stage(stream, f"{work}/out", f"{work}/checkpoint"))
        if i % 2:
            before = sinks.latest_rows(spark, f"{work}/out", keys, ["stage"]).collect()
            early = sinks.latest_rows(spark, f"{work}/out", keys, ["stage"])
            for _ in range(2):
                sinks.compact_changes(spark, f"{work}/out", keys, stopped=True)
                log = sinks.read_changes(spark, f"{work}/out")
                assert sorted(map(tuple, log.select(*keys, "stage").collect())) == sorted(map(tuple, before))
            assert sorted(map(tuple, early.collect())) == sorted(map(tuple, before))
            assert sinks.remove_compacted(spark, f"{work}/out") == []
            assert sorted(map(tuple, early.collect())) == sorted(map(tuple, before))
            assert sinks.remove_compacted(spark, f"{work}/out", reader_seconds=0) == []
            _same(sinks.read_changes(spark, f"{work}/out").select(*keys, "stage"), log.select(*keys, "stage"))
    _same(log.select(*keys, "stage"), funnel.visit_stage(tracking))
    stored = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(f"{work}/out")
    assert stored.where("stage is not null").count() == log.count()


def test_a_replayed_batch_leaves_what_the_stopped_run_wrote(spark, monkeypatch):
    log = tempfile.mkdtemp(prefix="replay-") + "/log"
    first, second = (spark.createDataFrame(rows, "k string, v int") for rows in ([("a", 1), ("b", 1)], [("a", 2)]))
    sinks.write_changes(first, log, 0)
    sinks.write_changes(second.limit(0), log, 1)
    monkeypatch.setattr(sinks, "RUN", "later")
    for _ in range(2):
        sinks.write_changes(second, log, 1)
    sinks.write_changes(first.where("k = 'b'"), log, 2)
    current = [("a", 2), ("b", 1)]
    assert sorted(map(tuple, sinks.latest_rows(spark, log, ["k"], ["v"]).collect())) == current
    sinks.compact_changes(spark, log, ["k"], stopped=True)
    left = sinks.remove_compacted(spark, log, reader_seconds=0)
    assert sorted(left) == [f"{log}/period=0/batch_id={n}" for n in (0, 1)]
    assert spark.read.parquet(left[0]).count() + spark.read.parquet(left[1]).count() == 4
    assert sorted(map(tuple, sinks.latest_rows(spark, log, ["k"], ["v"]).collect())) == current


def test_requests_survive_restart_and_late_polls_never_win(spark, sf_small):
    work = tempfile.mkdtemp(prefix="requests-")
    requests = spark.read.schema(schemas.REQUESTS).parquet(f"{sf_small}/requests.parquet")
    polls = spark.createDataFrame([(1, p, 200, '{"purchases":[%s],"emails":[]}' % ",".join("1" * p)) for p in (1, 2, 3)],
                                  schemas.SNAPSHOTS)
    for part in range(2):
        requests.where(F.abs(F.hash("event_id")) % 2 == part).unionAll(requests.limit(20)).write.mode("append").parquet(
            f"{work}/feed")
        for query in streams.start_request_ingest(spark.readStream.schema(schemas.REQUESTS).parquet(f"{work}/feed"),
                                                  f"{work}/events", f"{work}/failed", f"{work}/checkpoint"):
            sinks.run(query)
        polls.where("poll_id % 2 = 1" if part == 0 else "poll_id = 2").write.mode("append").parquet(f"{work}/polls")
        sinks.run(streams.start_latest_snapshot(spark.readStream.schema(schemas.SNAPSHOTS).parquet(f"{work}/polls"),
                                                f"{work}/latest", f"{work}/latest-checkpoint"))
    ok, failed = ingest.split_failed_requests(requests.distinct())
    _same(spark.read.parquet(f"{work}/events").select("event_id", "kind"),
          ingest.ingest_track_requests(ok).select("event_id", "kind"))
    _same(spark.read.parquet(f"{work}/failed").select("event_id"), failed.select("event_id"))
    latest = sinks.latest_rows(spark, f"{work}/latest", ["source_id"], ["poll_id", "purchases_count"])
    assert [tuple(r) for r in latest.collect()] == [(1, 3, 3)]


def test_late_click_re_attributes_an_earlier_submission(spark):
    """Made-up rows arriving in three micro-batches, two of them late."""
    from tests.rows import tracking_df, tracking_rows
    work = tempfile.mkdtemp(prefix="late-")
    batches = [
        [(1, 0, "e", "v", "buy_click", "p1", None, None), (2, 10, "e", "v", "email_submission", None, "a@example.com", None),
         (3, 20, "e", "v", "buy_click", "p3", None, None), (4, 30, "e", "v", "email_submission", None, "b@example.com", None)],
        [(5, 5, "e", "v", "buy_click", "p5", None, None)],
        [(6, 3, "e", "v", "email_submission", None, "c@example.com", None), (5, 5, "e", "v", "buy_click", "p5", None, None)],
    ]
    expected = [{2: (1, "p1"), 4: (3, "p3")}, {2: (5, "p5"), 4: (3, "p3")}, {2: (5, "p5"), 4: (3, "p3"), 6: (1, "p1")}]
    for rows, want in zip(batches, expected):
        tracking_df(spark, tracking_rows(rows)).write.mode("append").parquet(f"{work}/feed")
        stream = spark.readStream.schema(schemas.TRACKING).parquet(f"{work}/feed")
        sinks.run(streams.start_attribute_signups(stream, f"{work}/out", f"{work}/ck"))
        got = streams.attributed_signups(spark, f"{work}/out").collect()
        assert {r["event_id"]: (r["click_id"], r["product_id"]) for r in got} == want


def test_double_click_alerts_survive_restart(spark, split_feed):
    work, tracking = _run_in_two_halves(spark, split_feed, streams.start_double_click_alerts)
    _same(streams.double_clicks(spark, f"{work}/out"), funnel.double_click_report(tracking))


def test_late_click_makes_an_alert_stale(spark):
    """Made-up clicks: a late click between two others replaces their pairing."""
    from tests.rows import tracking_df, tracking_rows
    work = tempfile.mkdtemp(prefix="doubles-")
    batches = [[(1, 0.0, "e", "v", "buy_click", "p", None, None), (2, 0.9, "e", "v", "buy_click", "p", None, None)],
               [(3, 0.5, "e", "v", "buy_click", "p", None, None)]]
    expected = [{2: (1, 900)}, {3: (1, 500), 2: (3, 400)}]
    for rows, want in zip(batches, expected):
        tracking_df(spark, tracking_rows(rows)).write.mode("append").parquet(f"{work}/feed")
        stream = spark.readStream.schema(schemas.TRACKING).parquet(f"{work}/feed")
        sinks.run(streams.start_double_click_alerts(stream, f"{work}/out", f"{work}/ck"))
        got = {r["event_id"]: (r["prev_click_id"], r["gap_ms"]) for r in streams.double_clicks(spark, f"{work}/out").collect()}
        assert got == want
