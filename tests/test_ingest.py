"""Write path, counters and dashboard polls on hand-built rows.

All rows here are made up for the tests: addresses use reserved example
domains, and the broken JSON bodies and junk counter values are deliberate.
"""

import json
import tempfile

from pyspark.sql import functions as F

from demandlens.functions import expressions as X
from demandlens.operators import counters as C
from demandlens.operators import ingest, snapshots
from demandlens.plans.jobs import import_json_log
from demandlens.sources import schemas
from tests.rows import at


def test_decode_log_content(spark):
    rows = [(1, at(0), "v", "e", "clicked buy"), (2, at(1), "v", "e", "a@example.com"),
            (3, at(2), "v", "e", "Clicked Buy"), (4, at(3), "v", "e", "hello"),
            (5, at(4), "v", "e", ""), (6, at(5), "v", "e", None), (7, at(6), "v", "e", "clicked buy "),
            (8, at(7), "v", "e", "a@example.com\n")]
    out = ingest.decode_event_log(spark.createDataFrame(rows, schemas.EVENT_LOG))
    kinds = {r["event_id"]: (r["kind"], r["email"]) for r in out.collect()}
    assert kinds == {1: ("buy_click", None), 2: ("email_submission", "a@example.com"), 3: ("unknown", None),
                     4: ("unknown", None), 5: ("unknown", None), 6: ("unknown", None), 7: ("unknown", None),
                     8: ("unknown", None)}


def test_email_validation(spark):
    cases = {
        "a@example.com": True, "a@localhost": True, "a..b+c@example.com": True,
        " A@Example.com ": True, "a@example.com\n": True, "": False, None: False,
        "clicked buy": False, "a@@example.com": False, "a@-x.example": False, "a@example.com.": False,
        "é@example.com": False, "a@" + "x" * 64 + ".com": False, "a@" + "x" * 63 + ".com": True,
    }
    df = spark.createDataFrame([(i, k) for i, k in enumerate(cases)], "event_id long, email string")
    for required in (True, False):
        out = {r["event_id"]: r for r in ingest.validate_emails(df, "email", required=required).collect()}
        for i, (k, valid) in enumerate(cases.items()):
            empty = k is None or k.strip() == ""
            expect = (not required) if empty else valid
            assert out[i]["email_valid"] is expect, (k, required)
    cleaned = {r["event_id"]: r["email"] for r in ingest.validate_emails(df, "email").collect()}
    assert cleaned[3] == "A@Example.com" and cleaned[4] == "a@example.com" and cleaned[6] is None


def test_encode_then_decode_gives_the_kind_back(spark):
    rows = [(1, at(0), "e", "v", "buy_click", "p", None, None),
            (2, at(1), "e", "v", "email_submission", None, "a@example.com", None),
            (3, at(2), "e", "v", "view", None, None, None)]
    t = spark.createDataFrame(rows, schemas.TRACKING)
    back = ingest.decode_event_log(ingest.encode_event_log(t))
    assert sorted((r["event_id"], r["kind"]) for r in back.collect()) == [(1, "buy_click"), (2, "email_submission")]


def test_requests_split_and_ingest(spark):
    rows = [(1, at(0), "e", "v", "/api/track/buy", 200, None),
            (2, at(1), "e", "v", "/api/track/email", 204, '{"email":"a@example.com"}'),
            (3, at(2), "e", "v", "/api/track/email", 200, "{"),
            (4, at(3), "e", "v", "/api/track/buy", 500, None),
            (5, at(4), "e", "v", "/api/track/buy", None, None),
            (6, at(5), "e", "v", "/other", 200, None),
            (7, at(6), "e", "v", "/api/track/email", 200, '{"email": 5}'),
            (8, at(7), "e", "v", "/api/track/email", 200, '{"Email": "b@example.com"}'),
            (9, at(8), "e", "v", "/api/track/email", 200, '["a@example.com"]'),
            (10, at(9), "e", "v", "/API/track/buy", 200, None)]
    req = spark.createDataFrame(rows, schemas.REQUESTS)
    ok, failed = ingest.split_failed_requests(req)
    assert sorted((r["event_id"], r["reason"]) for r in failed.collect()) == [(4, "http_error"), (5, "network_error")]
    assert ok.count() + failed.count() == req.count()
    events = {r["event_id"]: (r["kind"], r["email"]) for r in ingest.ingest_track_requests(ok).collect()}
    assert events == {1: ("buy_click", None), 2: ("email_submission", "a@example.com"),
                      3: ("email_submission", None), 7: ("email_submission", None),
                      8: ("email_submission", None), 9: ("email_submission", None)}


def js_parse_int(s):
    """A plain re-statement of a browser's parseInt for ASCII input, for comparison."""
    if s is None:
        return None
    i, n = 0, len(s)
    while i < n and s[i] in " \t\n\x0b\x0c\r":
        i += 1
    sign = 1
    if i < n and s[i] in "+-":
        sign = -1 if s[i] == "-" else 1
        i += 1
    if s[i:i + 2] in ("0x", "0X"):
        j = i + 2
        while j < n and s[j] in "0123456789abcdefABCDEF":
            j += 1
        digits, base = s[i + 2:j], 16
    else:
        j = i
        while j < n and s[j].isdigit() and s[j].isascii():
            j += 1
        digits, base = s[i:j], 10
    if not digits:
        return None
    v = sign * int(digits, base)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def test_counter_parse_cases(spark):
    cases = ["0", "42", " 7", "-4", "+5", "12abc", "3.9", "1e3", "0x1F", "-0x10", "abc", " ", "0x", "NaN",
             "9" * 20, "9223372036854775807", "-9223372036854775808", "9223372036854775808",
             "0x7FFFFFFFFFFFFFFF", "0x8000000000000000", "-0x8000000000000000", "0x0000000000000000001",
             "\t\n+0012z", "--1", "+-1", "0X1g", "00x1"]
    df = spark.createDataFrame([(c,) for c in cases], "v string")
    got = [r[0] for r in df.select(X.parse_leading_integer("v")).collect()]
    assert got == [js_parse_int(c) for c in cases]


def test_read_and_init_counters(spark):
    stores = spark.createDataFrame([(1,), (2,), (3,)], schemas.STORES)
    counters = spark.createDataFrame([
        (1, "buyClicksCount", "12abc"), (1, "emailSubmissionsCount", ""), (2, "buyClicksCount", None),
        (2, "theme", "dark"), (4, "BuyClicksCount", "9"), (4, "emailSubmissionsCount", " ")], schemas.COUNTERS)
    read = {r["store_id"]: (r["buy_clicks"], r["email_submissions"]) for r in C.read_counters(counters).collect()}
    assert read == {1: (12, 0), 2: (0, 0), 4: (0, None)}
    init = C.init_counters(stores, counters)
    got = sorted((r["store_id"], r["key"], r["value"]) for r in init.collect())
    assert got == [(1, "buyClicksCount", "12abc"), (1, "emailSubmissionsCount", "0"),
                   (2, "buyClicksCount", "0"), (2, "emailSubmissionsCount", "0"), (2, "theme", "dark"),
                   (3, "buyClicksCount", "0"), (3, "emailSubmissionsCount", "0"),
                   (4, "BuyClicksCount", "9"), (4, "buyClicksCount", "0"), (4, "emailSubmissionsCount", " ")]
    again = sorted((r["store_id"], r["key"], r["value"]) for r in C.init_counters(stores, init).collect())
    assert again == got
    assert sorted(r["store_id"] for r in C.orphan_counter_stores(stores, counters).collect()) == [4]
    bad = sorted((r["store_id"], r["value"]) for r in C.counter_parse_failures(counters).collect())
    assert bad == [(4, " ")]


BODY = json.dumps({"purchases": [{"timestamp": "2024-01-01T00:00:07Z", "productId": "p1"},
                                 {"timestamp": 1704459849000, "productId": 7}, {"timestamp": "nope"}],
                   "emails": [{"timestamp": "2024-01-05T13:04:09Z", "email": "a@example.com"}]})


def _polls(spark):
    rows = [(1, 1, 200, '{"purchases":[],"emails":[]}'), (1, 2, 200, BODY), (1, 2, 200, BODY),
            (1, 3, 500, '{"purchases":[],"emails":[]}'), (1, 4, 200, "<!doctype html>"),
            (2, 1, 200, '{"purchases":[]}'), (3, 1, 200, '{"purchases":[],"emails":null}'),
            (3, 2, None, '{"purchases":[],"emails":[]}'), (4, 7, 204, '{"purchases":[],"emails":[]}'),
            (4, 5, 200, '{"purchases":[{"timestamp":"2024-01-01T00:00:00+05:00"}],"emails":[]}')]
    return spark.createDataFrame(rows, schemas.SNAPSHOTS)


def test_latest_good_snapshot(spark):
    latest = {r["source_id"]: r for r in snapshots.latest_good_snapshot(_polls(spark)).collect()}
    assert latest[1]["poll_id"] == 2 and len(latest[1]["purchases"]) == 3
    assert latest[2]["poll_id"] is None and latest[2]["purchases"] == [] and latest[2]["emails"] == []
    assert latest[3]["poll_id"] is None
    assert latest[4]["poll_id"] == 7
    health = {r["source_id"]: r for r in snapshots.snapshot_poll_health(_polls(spark)).collect()}
    assert (health[1]["polls"], health[1]["ok_polls"], health[1]["failed_polls"]) == (4, 2, 2)
    assert health[1]["last_ok_poll_id"] == 2 and health[2]["last_ok_poll_id"] is None


def test_listings(spark):
    polls = _polls(spark)
    purchases = sorted(tuple(r) for r in snapshots.purchase_click_report(polls).collect())
    assert purchases == [(1, 0, "1/1/2024, 12:00:07 AM", "p1"), (1, 1, "1/5/2024, 1:04:09 PM", "7"),
                         (1, 2, None, None)]
    emails = [tuple(r) for r in snapshots.email_submission_report(polls).collect()]
    assert emails == [(1, 0, "1/5/2024, 1:04:09 PM", "a@example.com")]
    ny = snapshots.purchase_click_report(polls, tz="America/New_York").where(F.col("pos") == 0).collect()
    assert ny[0]["date"] == "12/31/2023, 7:00:07 PM"


def test_remap_with_fallback(spark):
    lookup = spark.createDataFrame([("a", "A"), ("b", "b"), ("c", ""), ("e", None)], schemas.LOOKUP)
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, None), (6, "e"), (7, "A")],
                               "event_id long, product_id string")
    for limit in (100, 0):
        out = ingest.remap_with_fallback(df, "product_id", lookup, out="mapped")
        assert sorted((r["event_id"], r["mapped"]) for r in out.collect()) == [
            (1, "A"), (2, "b"), (3, "c"), (4, "d"), (5, None), (6, "e"), (7, "A")]


def test_text_after_a_json_document_makes_it_unreadable(spark):
    """Made-up endings that close an array or an object around the document."""
    endings = ["] x", "} x", "]", "}", ', "b": 2', ",{}", "] // x", "x"]
    body, poll = '{"email": "a@example.com"}', '{"purchases": [], "emails": []}'
    bodies = spark.createDataFrame([(i, body + e) for i, e in enumerate(["", " \n", *endings])], "id long, body string")
    got = {r[0]: r[1] for r in bodies.select("id", X.json_string_field("body", "email")).collect()}
    assert [got[i] for i in range(len(got))] == 2 * ["a@example.com"] + len(endings) * [None]
    polls = [(1, i, 200, poll + e) for i, e in enumerate(["", " \n", *endings])]
    read = snapshots.read_tracking_snapshots(spark.createDataFrame(polls, schemas.SNAPSHOTS)).collect()
    assert [r.ok for r in sorted(read, key=lambda r: r.poll_id)] == 2 * [True] + len(endings) * [False]
    folder = tempfile.mkdtemp(prefix="lines-")
    lines = [(f'{{"event_id": {i}}}{e}',) for i, e in enumerate(["", " ", *endings])]
    spark.createDataFrame(lines, "value string").write.text(f"{folder}/in")
    log = import_json_log(spark, f"{folder}/in", f"{folder}/log", f"{folder}/unreadable")
    assert sorted(r.event_id for r in log.collect()) == [0, 1]
    assert spark.read.parquet(f"{folder}/unreadable").count() == len(endings)
