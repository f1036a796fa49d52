"""Funnel, counting and scan operators on hand-built rows (made up for the tests)."""

import datetime as dt


from demandlens.operators import funnel, interest, waitlist
from tests.rows import FUNNEL, at, tracking_df, tracking_rows


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_counts_and_rate(spark):
    t = tracking_df(spark, FUNNEL)
    assert _rows(interest.interest_counts(t), "buy_clicks", "email_submissions") == [(6, 3)]
    rate = interest.conversion_rate(t, ["experiment"]).collect()
    assert len(rate) == 1 and rate[0]["buy_clicks"] == 6 and rate[0]["email_submissions"] == 3
    assert abs(rate[0]["conversion_rate"] - 0.5) < 1e-12


def test_hundred_clicks_one_email(spark):
    rows = [(i, i, "e", "v", "buy_click", "p", None, None) for i in range(100)]
    rows.append((100, 200, "e", "v", "email_submission", None, "x@example.com", None))
    rate = interest.conversion_rate(tracking_df(spark, tracking_rows(rows)), ["experiment"]).collect()
    assert rate[0]["conversion_rate"] == 0.01


def test_empty_input_gives_one_zero_row(spark):
    t = tracking_df(spark, [])
    assert _rows(interest.interest_counts(t), "buy_clicks", "email_submissions") == [(0, 0)]


def test_rate_null_without_clicks_and_keys_without_interest(spark):
    rows = tracking_rows([(1, 0, "a", "v", "view", None, None, None),
                          (2, 1, None, "w", "email_submission", None, "x@example.com", None)])
    out = {r["experiment"]: r for r in interest.conversion_rate(tracking_df(spark, rows), ["experiment"]).collect()}
    assert out["a"]["buy_clicks"] == 0 and out["a"]["conversion_rate"] is None
    assert out[None]["email_submissions"] == 1 and out[None]["conversion_rate"] is None


def test_attribution(spark):
    out = funnel.attribute_signups(tracking_df(spark, FUNNEL))
    assert _rows(out, "event_id", "click_id", "product_id") == [(6, 5, "p1"), (10, 9, "p2"), (12, None, None)]


def test_unconverted_clicks(spark):
    out = funnel.unconverted_clicks(tracking_df(spark, FUNNEL))
    assert _rows(out, "event_id") == [(7,), (8,), (11,)]


def test_waitlist(spark):
    out = waitlist.restock_waitlist(tracking_df(spark, FUNNEL))
    assert _rows(out, "email", "submissions", "first_ts") == [
        ("a@example.com", 2, at(9)), ("b@example.com", 1, at(30))]


def test_visit_stage(spark):
    out = funnel.visit_stage(tracking_df(spark, FUNNEL))
    assert _rows(out, "visit_id", "stage") == [
        ("v1", "subscribed"), ("v2", "sold_out"), ("v3", "sold_out"), ("v4", "browsing"),
        ("v5", "browsing"), ("v6", "browsing")]


def test_running_quantity(spark):
    out = funnel.running_quantity(tracking_df(spark, FUNNEL))
    assert [r["quantity"] for r in out.orderBy("event_id").collect()] == [1, 2, 3, 2]


def test_quantity_at_click(spark):
    out = funnel.quantity_at_click(tracking_df(spark, FUNNEL))
    assert _rows(out, "event_id", "quantity") == [(5, 2), (7, 1), (8, 1), (9, 1), (11, 1)]


def test_stage_history_ends_in_final_stage(spark):
    t = tracking_df(spark, FUNNEL)
    hist = funnel.visit_stage_history(t)
    assert _rows(hist, "event_id", "stage") == [
        (5, "sold_out"), (6, "subscribed"), (7, "sold_out"), (8, "sold_out"), (9, "sold_out"),
        (10, "subscribed"), (11, "sold_out"), (12, "browsing")]


def test_double_clicks(spark):
    rows = tracking_rows([(1, 0, "e", "v", "buy_click", None, None, None),
                          (2, 0.5, "e", "v", "buy_click", None, None, None),
                          (3, 2.0, "e", "v", "buy_click", None, None, None),
                          (4, 2.0, "e", "v", "buy_click", None, None, None),
                          (5, 3.0, "e", "v", "email_submission", None, "x@example.com", None),
                          (6, 3.9, "e", "v", "buy_click", None, None, None)])
    out = funnel.double_click_report(tracking_df(spark, rows))
    assert _rows(out, "event_id", "prev_click_id", "gap_ms") == [(2, 1, 500), (4, 3, 0)]


def test_signup_delay_and_visit_rate(spark):
    t = tracking_df(spark, FUNNEL)
    assert _rows(funnel.signup_delay(t), "event_id", "click_id", "delay_seconds") == [(6, 5, 5.0), (10, 9, 5.0)]
    rate = funnel.visit_conversion_rate(t).collect()[0]
    assert (rate["visits"], rate["clicked_visits"], rate["converted_visits"]) == (6, 3, 2)


def test_scans_split_a_visit_into_many_slices(spark):
    """One visit spread over many one-second slices gives the same answers."""
    rows = []
    kinds = ["quantity_step", "buy_click", "quantity_step", "email_submission", "quantity_step", "buy_click"]
    for i in range(60):
        kind = kinds[i % len(kinds)]
        rows.append((i + 1, i * 0.7, "e", "hot", kind, f"p{i % 3}" if kind == "buy_click" else None,
                     "x@example.com" if kind == "email_submission" else None,
                     (-1 if i % 4 else 1) if kind == "quantity_step" else None))
    t = tracking_df(spark, tracking_rows(rows))
    for op in (funnel.attribute_signups, funnel.running_quantity, funnel.visit_stage_history,
               funnel.unconverted_clicks, funnel.quantity_at_click):
        fine = op(t, slice_seconds=1, hot_rows=0).orderBy("event_id").collect()
        coarse = op(t).orderBy("event_id").collect()
        assert fine == coarse, op.__name__


def test_top_products_ties_by_id(spark):
    rows = tracking_rows([(1, 0, "e", "v", "buy_click", "b", None, None),
                          (2, 1, "e", "v", "buy_click", "a", None, None),
                          (3, 2, "e", "v", "buy_click", "c", None, None),
                          (4, 3, "e", "v", "buy_click", "c", None, None)])
    out = interest.top_products_by_clicks(tracking_df(spark, rows), k=2)
    assert _rows(out, "rank", "product_id", "buy_clicks") == [(1, "c", 2), (2, "a", 1)]


def test_hourly_series_has_no_gaps(spark):
    rows = tracking_rows([(1, 0, "e", "v", "buy_click", None, None, None),
                          (2, 3 * 3600 + 5, "e", "v", "email_submission", None, "x@example.com", None)])
    out = interest.hourly_interest_series(tracking_df(spark, rows)).orderBy("hour").collect()
    assert [(r["buy_clicks"], r["email_submissions"]) for r in out] == [(1, 0), (0, 0), (0, 0), (0, 1)]
    assert out[0]["hour"] == dt.datetime(2024, 1, 1, 0, 0)


def test_late_arrival(spark):
    from demandlens.operators.quality import late_arrival_report
    rows = tracking_rows([(1, 10_000, "e", "v", "view", None, None, None),
                          (2, 100, "e", "v", "view", None, None, None),
                          (3, 20_000, "e", "v", "view", None, None, None),
                          (4, 17_000, "e", "v", "view", None, None, None)])
    out = late_arrival_report(tracking_df(spark, rows), id_block=2)
    assert _rows(out, "event_id", "lateness_seconds") == [(2, 9900.0)]


def test_visit_duration_matches_exact_ranks(spark):
    """Percentiles agree with a brute-force rank computation on built visits."""
    import math
    rows, eid = [], 0
    delays = {"a": [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5], "b": [10, 20]}
    for exp, ds in delays.items():
        for i, d in enumerate(ds):
            eid += 1
            rows.append((eid, 100 * i, exp, f"{exp}{i}", "view", None, None, None))
            eid += 1
            rows.append((eid, 100 * i + d, exp, f"{exp}{i}", "buy_click", "p", None, None))
    out = {r["experiment"]: r for r in funnel.visit_duration_report(tracking_df(spark, tracking_rows(rows))).collect()}
    for exp, ds in delays.items():
        ordered = sorted(ds)
        for p, col in ((0.5, "p50_seconds_to_click"), (0.9, "p90_seconds_to_click")):
            assert out[exp][col] == ordered[max(0, math.ceil(p * len(ordered)) - 1)]
        assert out[exp]["clicked_visits"] == len(ds) and out[exp]["submitting_visits"] == 0


def test_hot_visits_and_daily_funnel(spark):
    rows = [(i, i, "e", "bot", "buy_click", "p", None, None) for i in range(1, 8)]
    rows += [(100, 0, "e", "v", "buy_click", "p", None, None),
             (101, 1, "e", "v", "email_submission", None, "x@example.com", None),
             (102, 90_000, "e", "w", "view", None, None, None)]
    t = tracking_df(spark, tracking_rows(rows))
    hot = funnel.hot_visit_report(t, min_events=5).collect()
    assert [(r["visit_id"], r["events"], r["buy_clicks"]) for r in hot] == [("bot", 7, 7)]
    assert abs(hot[0]["click_share"] - 7 / 8) < 1e-12
    daily = _rows(funnel.experiment_daily_funnel(t), "day", "visits", "clicked_visits", "subscribed_visits")
    assert [d[1:] for d in daily] == [(2, 2, 1), (1, 0, 0)]
