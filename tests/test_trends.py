"""Signup times, running bounds, demand shifts and stored summaries."""

import datetime as dt
import math
import random
import tempfile
from itertools import combinations

import numpy as np
import pytest

from demandlens.operators import trends
from demandlens.plans import summaries
from demandlens.plans import trends as daily
from demandlens.sources import versions
from demandlens.sources.tables import read_table
from tests.compare import duckdb_result
from tests.rows import tracking_df, tracking_rows

DAY = 86_400


def test_open_visits_are_at_risk_until_the_end(spark):
    """Made-up visits: one signs up after 5 s, one after 20 s, one is open for 10 s only."""
    rows = tracking_rows([
        (1, 0, "e", "a", "buy_click", "p", None, None), (2, 5.9, "e", "a", "email_submission", None, "a@example.com", None),
        (3, 0, "e", "b", "email_submission", None, "b@example.com", None), (4, 1, "e", "b", "buy_click", "p", None, None),
        (5, 21, "e", "b", "email_submission", None, "b@example.com", None), (6, 90, "e", "c", "buy_click", "p", None, None),
        (7, 100, "x", "d", "buy_click", "p", None, None), (8, 3, "e", "a", "buy_click", "p", None, None)])
    got = trends.signup_time_curve(tracking_df(spark, rows)).collect()
    assert sorted((r.experiment, r.elapsed_seconds, r.at_risk, r.signups, round(r.open_share, 9)) for r in got) == [
        ("e", 5, 3, 1, round(2 / 3, 9)), ("e", 20, 1, 1, 0.0)]


def test_bounds_are_where_the_bet_reaches_its_level():
    n = np.array([1, 1, 5, 40, 1000, 10 ** 8, 7])
    k = np.array([0, 1, 2, 1, 730, 123, 7])
    low, high = trends.rate_bounds(n, k)
    for a, b, p, q in zip(n.tolist(), k.tolist(), low.tolist(), high.tolist()):
        bet = lambda p: (math.log(a + 1) + math.lgamma(a + 1) - math.lgamma(b + 1) - math.lgamma(a - b + 1)
                         + b * math.log(p) + (a - b) * math.log1p(-p))
        assert p == 0 if b == 0 else abs(bet(p) - math.log(0.05)) < 1e-4 and p < b / a
        assert q == 1 if b == a else abs(bet(q) - math.log(0.05)) < 1e-4 and q > b / a


def test_repeated_looks_rarely_exclude_the_true_rate():
    random_ = np.random.default_rng(6)
    wrong = 0
    for _ in range(300):
        converted = np.cumsum(random_.random(400) < 0.1)
        low, high = trends.rate_bounds(np.arange(1, 401), converted)
        wrong += bool(((low > 0.1) | (high < 0.1)).any())
    assert wrong <= 0.05 * 300


def test_periods_equal_the_best_of_all_divisions():
    def worth(counts, cuts):
        parts = [counts[a:b] for a, b in zip([0, *cuts], [*cuts, len(counts)])]
        return sum(sum(p) * math.log(sum(p) / len(p)) if sum(p) else 0 for p in parts) - 3 * len(cuts)

    rng = random.Random(4)
    for _ in range(60):
        counts = [rng.choice([0, 1, 2, 9, 30]) for _ in range(rng.randint(1, 9))]
        best = max(worth(counts, cuts) for n in range(len(counts)) for cuts in combinations(range(1, len(counts)), n))
        periods = trends.level_periods(np.array(counts, float), 3)
        assert [a for a, _ in periods][1:] == [b + 1 for _, b in periods][:-1] and periods[-1][1] == len(counts) - 1
        assert worth(counts, [a for a, _ in periods][1:]) == pytest.approx(best)


def test_planted_jumps_are_found_and_flat_demand_has_none(spark):
    """Made-up clicks: one experiment goes from 2 visits a day to 20, the other stays at 5."""
    rows = [(None, d * DAY + i, "jump", f"v{d}-{i}", "buy_click", "p", None, None) for d in range(20)
            for i in range(2 if d < 8 or d > 14 else 20)]
    rows += [(None, d * DAY + i, "flat", f"w{d}-{i}", "buy_click", "p", None, None) for d in range(20) for i in range(5)]
    rows = [(n, *r[1:]) for n, r in enumerate(rows)]
    got = trends.demand_shifts(tracking_df(spark, tracking_rows(rows))).collect()
    day = lambda d: dt.date(2024, 1, 1) + dt.timedelta(days=d)
    assert sorted(tuple(r) for r in got) == [
        ("flat", day(0), day(18), 95, 5.0), ("jump", day(0), day(7), 16, 2.0), ("jump", day(8), day(14), 140, 20.0),
        ("jump", day(15), day(18), 8, 2.0)]
    assert trends.demand_shifts(tracking_df(spark, [])).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_running_totals_equal_those_of_the_visits(spark, data_root, tables):
    sql = """WITH ev AS (SELECT DISTINCT event_id, ts, experiment, visit_id, kind FROM tracking
        WHERE experiment IS NOT NULL AND visit_id IS NOT NULL),
    v AS (SELECT experiment, min((ts, event_id)) FILTER (WHERE kind = 'buy_click') AS c,
                 max((ts, event_id)) FILTER (WHERE kind = 'email_submission') AS s FROM ev GROUP BY experiment, visit_id),
    d AS (SELECT experiment, timezone('UTC', c[1])::DATE AS day, count(*) AS n, count(*) FILTER (WHERE s > c) AS k
          FROM v WHERE c IS NOT NULL GROUP BY ALL)
    SELECT experiment, day, (sum(n) OVER w)::BIGINT, (sum(k) OVER w)::BIGINT FROM d
    WINDOW w AS (PARTITION BY experiment ORDER BY day)"""
    got = daily.conversion_monitor(spark, f"{data_root}/{tables}").collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(duckdb_result(f"{data_root}/{tables}", sql)[1])
    assert all(r.rate_low <= r.conversion_rate <= r.rate_high for r in got)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_trailing_weeks_equal_a_full_scan(spark, data_root, tables):
    want = {r[:2]: r[2:] for r in duckdb_result(f"{data_root}/{tables}", summaries.ROLLING_DEMAND_SQL)[1]}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in summaries.rolling_demand_report(spark, f"{data_root}/{tables}").collect()}
    assert set(got) == set(want)
    for key, (clicks, submissions, rate, visitors) in got.items():
        assert (clicks, submissions) == want[key][:2] and rate == pytest.approx(want[key][2])
        assert abs(visitors - want[key][3]) <= 0.05 * want[key][3]


def test_late_events_renew_only_their_day(spark, odd_dir):
    path = tempfile.mkdtemp(prefix="summaries-") + "/daily"
    tracking, visits = read_table(spark, odd_dir, "tracking"), read_table(spark, odd_dir, "visits")
    late = dt.date(2025, 4, 2)
    early = tracking.where("not (to_date(ts) = '2025-04-02' and event_id % 3 = 0)")
    summaries.store_summaries(spark, path, early, visits)
    before = versions.current(spark, path).folders
    summaries.store_summaries(spark, path, tracking, visits, days=[late])
    after = versions.current(spark, path).folders
    assert {day for day in after if after[day] != before.get(day)} == {f"day={late}"}
    whole = tempfile.mkdtemp(prefix="summaries-") + "/daily"
    summaries.store_summaries(spark, whole, tracking, visits)
    rows = lambda p: sorted(map(tuple, summaries.rolling_demand(spark, p).collect()))
    assert rows(path) == rows(whole)
