"""Approximate and open-ended queries against brute-force answers on the feed tables."""

import bisect
import collections

from pyspark.sql import functions as F

from demandlens.operators import funnel, sketches
from demandlens.sources.tables import read_table


def _within(estimate, exact):
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_distinct_estimates(spark, data_root):
    for tables in ("sf0.01", "odd"):
        t = read_table(spark, f"{data_root}/{tables}", "tracking")
        exact = {r[0]: r[1] for r in t.where(F.col("experiment").isNotNull() & F.col("visit_id").isNotNull())
                 .groupBy("experiment").agg(F.countDistinct("visit_id")).collect()}
        est = {r["experiment"]: r["visits_estimate"] for r in sketches.approx_distinct_visits(t).collect()}
        assert set(est) == set(exact)
        assert all(_within(est[k], exact[k]) for k in exact)
        subs = t.where((F.col("kind") == "email_submission") & F.col("email").isNotNull()
                       & F.col("experiment").isNotNull())
        exact = {r[0]: r[1] for r in subs.groupBy("experiment").agg(F.countDistinct("email")).collect()}
        est = {r["experiment"]: r["subscribers_estimate"] for r in sketches.approx_distinct_subscribers(t).collect()}
        assert set(est) == set(exact)
        assert all(_within(est[k], exact[k]) for k in exact)


def test_heavy_hitters(spark, data_root):
    t = read_table(spark, f"{data_root}/sf0.01", "tracking")
    clicks = {(r["event_id"], r["product_id"]) for r in t.where(
        (F.col("kind") == "buy_click") & F.col("product_id").isNotNull()).select("event_id", "product_id").collect()}
    counts = collections.Counter(p for _, p in clicks)
    n = sum(counts.values())
    out = {r["product_id"]: r["clicks_estimate"] for r in sketches.approx_top_products(t).collect()}
    assert all(p in out for p, c in counts.items() if c >= 0.01 * n)
    assert all(counts[p] >= 0.005 * n and abs(e - counts[p]) <= 0.001 * n for p, e in out.items())


def test_delay_percentiles_rank_error(spark, data_root):
    t = read_table(spark, f"{data_root}/sf0.01", "tracking")
    delays = collections.defaultdict(list)
    for r in funnel.signup_delay(t).collect():
        delays[r["experiment"]].append(r["delay_seconds"])
    out = {r["experiment"]: r for r in funnel.signup_delay_percentiles(t).collect()}
    assert set(out) == set(delays)
    for exp, ds in delays.items():
        ds.sort()
        assert out[exp]["attributed"] == len(ds)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = out[exp][col]
            assert v in ds
            share_le = bisect.bisect_right(ds, v) / len(ds)
            share_lt = bisect.bisect_left(ds, v) / len(ds)
            assert share_lt - 0.01 <= q <= share_le + 0.01


def test_every_experiment_gets_an_estimate(spark):
    """Made-up rows: an experiment whose rows have no visit id still gets a row, with 0."""
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "v1"), ("b", ""), ("b", "v1"), (None, "v")],
                               "experiment string, visit_id string")
    out = sorted(map(tuple, sketches.approx_distinct(df, "experiment", "visit_id", "n").collect()))
    assert out == [("a", 0), ("b", 2)]
