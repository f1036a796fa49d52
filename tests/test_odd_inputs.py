"""Inputs that are rare in the feeds; all addresses and bodies are made up for the tests."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from demandlens.functions import expressions as X
from demandlens.operators import funnel, ingest, quality, snapshots
from demandlens.plans import jobs
from demandlens.sources import schemas
from demandlens.sources.tables import append_event_log, read_event_log_folder
from tests.rows import tracking_df, tracking_rows


def test_very_long_addresses_are_checked(spark):
    address = "a@" + ".".join(["b"] * 50_000)
    rows = tracking_df(spark, tracking_rows([(1, 0, "e", "v", "email_submission", None, address, None)]))
    assert [r.email_valid for r in ingest.submitted_emails(rows).collect()] == [True]
    log = spark.createDataFrame([(1, datetime(2025, 3, 4), "v", "e", address)], schemas.EVENT_LOG)
    assert ingest.decode_event_log(log).where(F.col("kind") == "email_submission").count() == 1


def test_only_ascii_space_is_trimmed(spark):
    values = ["x  ", "\t x \r\n", "", None]
    rows = spark.createDataFrame([(v,) for v in values], "email string").select(X.clean_email("email"))
    assert [r[0] for r in rows.collect()] == ["x  ", "x", "", None]


def test_poll_bodies_must_be_one_json_object_with_two_arrays(spark):
    good = '{"purchases":[],"emails":[]}'
    bodies = {good: True, f" {good}\n": True, '{"purchases":[5],"emails":["a"]}': True, good.replace('"', "'"): False,
              f"{good} x": False, f"{good},{good}": False, f"[{good}]": False, "[]": False, "": False,
              '{"purchases":{},"emails":[]}': False, '{"purchases":[],"emails":null}': False, good[:-1]: False}
    polls = spark.createDataFrame([(i, 1, 200, b) for i, b in enumerate(bodies)], schemas.SNAPSHOTS)
    got = {r.source_id: r.ok for r in snapshots.read_tracking_snapshots(polls).collect()}
    assert [got[i] for i in range(len(bodies))] == list(bodies.values())


def test_click_dates_and_numbers(spark):
    times = {"1704459849000": "1/5/2024, 1:04:09 PM", "1704459849000.0": "1/5/2024, 1:04:09 PM",
             '"1704459849000"': "1/5/2024, 1:04:09 PM", '"2024-01-05T13:04Z"': "1/5/2024, 1:04:00 PM",
             '"2024-01-05T13:04:09.5+02:00"': "1/5/2024, 11:04:09 AM", '"2024-01-05"': "1/5/2024, 12:00:00 AM",
             '"2024-1-5"': None, '"nope"': None, "null": None}
    body = '{"purchases":[%s],"emails":[]}' % ",".join('{"timestamp":%s,"productId":1704459849000.0}' % t for t in times)
    polls = spark.createDataFrame([(1, 1, 200, body)], schemas.SNAPSHOTS)
    rows = snapshots.purchase_click_report(polls).orderBy("pos").collect()
    assert [r.date for r in rows] == list(times.values())
    assert {r.product_id for r in rows} == {"1704459849000"}


def test_request_bodies_with_more_than_an_object_have_no_address(spark):
    bodies = {'{"email":"a@b.c"}': "a@b.c", '{"email":"a@b.c"} x': None, "{'email':'a@b.c'}": None, '{"email":5}': None}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(X.json_string_field("body", "email"))
    assert [r[0] for r in rows.collect()] == list(bodies.values())


def test_log_folders_keep_empty_and_missing_tags_apart(spark):
    rows = [(1, datetime(2025, 3, 4, 1, 2, 3, 456789), "v", "", "clicked buy"), (2, datetime(2025, 3, 4), None, None, ""),
            (3, datetime(2025, 3, 4), "v", "A b ", 'say "hi"\n\\ é')]
    log = spark.createDataFrame(rows, schemas.EVENT_LOG)
    for fmt in ("parquet", "json"):
        path = tempfile.mkdtemp(prefix="log-") + "/log"
        append_event_log(log, path, fmt)
        append_event_log(log, path, fmt)
        got = sorted((tuple(r) for r in read_event_log_folder(spark, path, fmt).collect()), key=lambda r: r[0])
        assert got == sorted(rows * 2, key=lambda r: r[0])


def test_a_merge_that_empties_a_day_leaves_no_old_row(spark):
    path = tempfile.mkdtemp(prefix="merge-") + "/table"
    day = 86_400
    row = lambda i, t: (i, t, "e", "v", "view", None, None, None)
    jobs.load_clean_tracking(spark, tracking_df(spark, tracking_rows([row(1, 0), row(2, day), row(3, day)])), path)
    for _ in range(2):
        merged = jobs.merge_tracking_batch(spark, path, tracking_df(spark, tracking_rows([row(1, day), row(4, 2 * day)])))
        assert sorted(r.event_id for r in merged.collect()) == [1, 2, 3, 4]


def test_double_clicks_end_at_exactly_one_second(spark):
    rows = tracking_rows([(1, 0.0, "e", "v", "buy_click", "p", None, None), (2, 1.0, "e", "v", "buy_click", "p", None, None),
                          (3, 2.0005, "e", "v", "buy_click", "p", None, None)])
    assert [tuple(r) for r in funnel.double_click_report(tracking_df(spark, rows)).collect()] == [(2, 1, 1000)]


def test_lateness_over_sparse_ids(spark):
    rows = spark.createDataFrame([(1, datetime(2025, 3, 9)), (1 << 40, datetime(2025, 3, 8)), (1 << 50, datetime(2025, 3, 10)),
                                  ((1 << 50) + 1, datetime(2025, 3, 9))], "event_id long, ts timestamp")
    got = {r.event_id: r.lateness_seconds for r in quality.late_arrival_report(rows, id_block=2).collect()}
    assert got == {1 << 40: 86_400.0, (1 << 50) + 1: 86_400.0}


def test_erasure_matches_cleaned_addresses_and_keeps_events(spark):
    path = tempfile.mkdtemp(prefix="erase-") + "/table"
    emails = ["A@b.example", " a@B.example\n", "other@b.example", "", None, " "]
    rows = [(i, i * 90_000, "e", "v", "email_submission", None, e, None) for i, e in enumerate(emails)]
    jobs.load_clean_tracking(spark, tracking_df(spark, tracking_rows(rows)), path)
    asked = spark.createDataFrame([("a@b.example",), ("a@b.example ",), ("\r\n",), (None,)], "email string")
    for _ in range(2):
        left = {r.event_id: r.email for r in jobs.erase_addresses(spark, path, asked).collect()}
        assert left == {0: None, 1: None, 2: "other@b.example", 3: "", 4: None, 5: " "}


def test_unreadable_log_lines_are_kept_aside(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    good = '{"event_id":1,"ts":"2025-03-04T01:02:03.456789Z","name":"","content":"a\\n\\"b\\" "}'
    lines = [good, good, good[:-1], good + " x", good + "," + good, "[]", "", "5", good.replace('"', "'")]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{root}/lines")
    for _ in range(2):
        log = jobs.import_json_log(spark, f"{root}/lines", f"{root}/log", f"{root}/aside").collect()
        assert [tuple(r) for r in log] == [(1, datetime(2025, 3, 4, 1, 2, 3, 456789), None, "", 'a\n"b" ')]
        aside = sorted(r[0] for r in spark.read.parquet(f"{root}/aside").collect())
        assert aside == sorted(lines[2:])
