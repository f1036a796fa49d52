"""Visits linked to people, against a plain union of sets."""

import re

import pytest

from demandlens.functions.expressions import EMAIL_PATTERN
from demandlens.operators import people
from demandlens.operators.components import connected_components
from demandlens.plans import batch
from tests.compare import duckdb_result
from tests.rows import tracking_df, tracking_rows

VALID = re.compile(EMAIL_PATTERN.replace(r"\z", r"\Z"))


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_visits_of_a_person_are_those_connected(spark, data_root, tables):
    tables_dir = f"{data_root}/{tables}"
    root = {v: v for v, in duckdb_result(tables_dir, "SELECT DISTINCT visit_id FROM tracking WHERE visit_id IS NOT NULL")[1]}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    first = {}
    left = duckdb_result(tables_dir, "SELECT visit_id, email FROM tracking WHERE kind = 'email_submission' AND email IS NOT NULL")[1]
    clean = lambda text: re.sub(r"[\r\n]", "", text).strip("\t\f ").translate({c: c + 32 for c in range(65, 91)})
    keys = [(v, clean(email)) for v, email in left if VALID.match(clean(email))]
    keys += duckdb_result(tables_dir, "SELECT visit_id, visitor_id FROM visits")[1]
    for visit, key in keys:
        if visit in root:
            a, b = find(visit), find(first.setdefault(key, visit))
            root[max(a, b)] = min(a, b)
    got = batch.link_visits_to_people(spark, tables_dir).collect()
    assert len(got) == len(root) and {r.visit_id: r.person_id for r in got} == {v: find(v) for v in root}


def test_only_shared_addresses_make_links(spark, monkeypatch):
    """Visits of one browser need none: they are one node already."""
    given = []
    monkeypatch.setattr(people, "connected_components", lambda links: given.append(links.count()) or connected_components(links))
    # Made-up visits: v0 to v8 in three browsers, of which two left the same address; v9 has no browser.
    left = lambda i, address: (i, i, "exp0", f"v{i}", "email_submission", None, address, None)
    tracking = tracking_df(spark, tracking_rows([left(i, f"only{i}@example.com") for i in range(10)]
                                                + [left(7, "a@example.com"), left(5, "A@example.com ")]))
    visits = [(f"v{i}", i % 3) for i in range(9)]
    rows = people.link_visits(tracking, spark.createDataFrame(visits, "visit_id string, visitor_id long")).collect()
    assert given.pop() <= 2
    assert dict(rows) == {f"v{i}": "v9" if i == 9 else "v0" if i % 3 == 0 else "v1" for i in range(10)} and len(rows) == 10
    # A visit listed with three browsers joins them.
    more = spark.createDataFrame([*visits, ("v4", 0), ("v4", 2)], "visit_id string, visitor_id long")
    rows = people.link_visits(tracking, more).collect()
    assert dict(rows) == {f"v{i}": "v9" if i == 9 else "v0" for i in range(10)} and len(rows) == 10


def test_stored_data_of_people_who_ask_takes_one_join(spark):
    # Made-up records: a visit that two people share, records without a visit, and a visit named like an address.
    rows = [("tracking", 1, "v1", " A@example.com"), ("event_log", 1, "v1", "clicked buy"), ("tracking", 2, "v1", "b@example.com"),
            ("requests", 3, None, "a@example.com\n"), ("requests", 4, None, "b@example.com"), ("event_log", 5, None, None),
            ("event_log", 6, None, "clicked buy"), ("tracking", 7, "a@example.com", None), ("tracking", 8, "v2", "c@example.com")]
    records = spark.createDataFrame([(s, i, None, "exp0", v, a) for s, i, v, a in rows],
                                    "source string, event_id long, ts timestamp, experiment string, visit_id string, stored_address string")
    asked = spark.createDataFrame([("a@example.com",), ("A@EXAMPLE.COM ",), ("clicked buy",), (None,), ("d@example.com",)], "email string")
    found = people.subscriber_data(records, asked)
    assert sorted((r.address, r.source, r.event_id, r.visit_id, r.stored_address) for r in found.collect()) == [
        ("a@example.com", "event_log", 1, "v1", None), ("a@example.com", "requests", 3, None, "a@example.com\n"),
        ("a@example.com", "tracking", 1, "v1", " A@example.com"), ("a@example.com", "tracking", 2, "v1", None)]
    # The records are read to find the visits of the people, and once more to list what belongs to them.
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 3
