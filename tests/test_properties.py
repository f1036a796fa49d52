"""Operators agree with plain sequential re-statements on generated visits."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from demandlens.operators import funnel
from tests.rows import tracking_df, tracking_rows

KINDS = ["buy_click", "email_submission", "quantity_step", "view", "BUY_CLICK", None]

event = st.tuples(
    st.sampled_from(["v1", "v2", "v3"]),          # visit
    st.integers(min_value=0, max_value=40),       # second
    st.sampled_from(KINDS),
    st.sampled_from([1, -1, None]),               # step delta
    st.booleans(),                                # redelivered copy
)


def _table(events):
    rows, ids = [], 0
    for visit, sec, kind, delta, copy in events:
        ids += 1
        row = (ids, sec, "e", visit, kind, f"p{ids % 2}" if kind == "buy_click" else None,
               "x@example.com" if kind == "email_submission" else None,
               delta if kind == "quantity_step" else None)
        rows.append(row)
        if copy:
            rows.append(row)
    return tracking_rows(rows)


def _by_visit(rows):
    visits = {}
    for r in {r[0]: r for r in rows}.values():
        visits.setdefault(r[3], []).append(r)
    return {v: sorted(rs, key=lambda r: (r[1], r[0])) for v, rs in visits.items()}


settings.register_profile("spark", max_examples=12, deadline=None,
                          suppress_health_check=[HealthCheck.function_scoped_fixture])
settings.load_profile("spark")


@given(st.lists(event, min_size=0, max_size=40))
def test_attribution_and_quantity_match_a_sequential_fold(spark, events):
    rows = _table(events)
    expect_att, expect_qty, expect_stage = {}, {}, {}
    for visit, evs in _by_visit(rows).items():
        last_click, qty, stage = None, 1, "browsing"
        for e in evs:
            kind = e[4]
            if kind == "quantity_step" and e[7] is not None:
                qty = max(1, qty + e[7])
                expect_qty[e[0]] = qty
            if kind == "buy_click":
                last_click = e
                stage = "sold_out"
            if kind == "email_submission":
                expect_att[e[0]] = (last_click[0], last_click[5]) if last_click else (None, None)
                if stage == "sold_out":
                    stage = "subscribed"
        expect_stage[visit] = stage
    t = tracking_df(spark, rows)
    for slice_seconds, hot_rows in ((1, 0), (60, 3), (60, 10**6)):
        opts = {"slice_seconds": slice_seconds, "hot_rows": hot_rows}
        att = {r["event_id"]: (r["click_id"], r["product_id"])
               for r in funnel.attribute_signups(t, **opts).collect()}
        assert att == expect_att
        qty = {r["event_id"]: r["quantity"] for r in funnel.running_quantity(t, **opts).collect()}
        assert qty == expect_qty
    stage = {r["visit_id"]: r["stage"] for r in funnel.visit_stage(t).collect()}
    assert stage == expect_stage


def test_results_do_not_depend_on_input_order_or_partitioning(spark, odd_dir):
    from pyspark.sql import functions as F

    from demandlens.operators import interest, waitlist
    from demandlens.sources.tables import read_table

    t = read_table(spark, odd_dir, "tracking")
    shuffled = t.repartition(7, F.xxhash64("event_id", F.lit("reorder"))).sortWithinPartitions(F.col("ts").desc())
    ops = [interest.conversion_rate, funnel.attribute_signups, funnel.running_quantity, funnel.visit_stage,
           funnel.unconverted_clicks, funnel.visit_stage_history, waitlist.restock_waitlist]
    for op in ops:
        a = sorted((tuple(r) for r in op(t).collect()), key=str)
        b = sorted((tuple(r) for r in op(shuffled).collect()), key=str)
        assert a == b, op.__name__
