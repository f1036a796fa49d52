"""Demand measured in people: visits joined to the visitors behind them.

Events are first reduced to one row per visit, so a visit with very many events
joins as one row, and copies of an event never count twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions import expressions as X
from demandlens.operators.components import connected_components
from demandlens.operators.events import position_key
from demandlens.sources.scratch import settle


def _visits_with_visitor(tracking: DataFrame, visits: DataFrame) -> DataFrame:
    """Per experiment and visit: its visitor (or null), clicks, first click and last submission."""
    rows = tracking.where(F.col("experiment").isNotNull()).select(
        "experiment", "visit_id", F.when(X.is_click("kind"), F.col("event_id")).alias("_click"),
        F.when(X.is_click("kind"), position_key()).alias("_clicked"),
        F.when(X.is_submission("kind"), position_key()).alias("_submitted"))
    # Rows that aren't clicks share one group per visit; copies of a click fall together.
    events = rows.groupBy("experiment", "visit_id", "_click").agg(
        F.min("_clicked").alias("_clicked"), F.max("_submitted").alias("_submitted"))
    per_visit = events.groupBy("experiment", "visit_id").agg(
        F.count("_click").alias("clicks"), F.min("_clicked").alias("first_click"),
        F.max("_submitted").alias("last_submission"))
    return per_visit.join(visits.select("visit_id", "visitor_id"), "visit_id", "left")


def visitor_funnel(tracking: DataFrame, visits: DataFrame) -> DataFrame:
    """Per experiment: visitors, those who clicked, and those who then left an address.

    A visitor counts once over all visits; clicks of unknown visitors are only
    counted as ``unidentified_clicks``.
    """
    per_visitor = _visits_with_visitor(tracking, visits).groupBy("experiment", "visitor_id").agg(
        F.sum("clicks").alias("clicks"), F.min("first_click").alias("first_click"),
        F.max("last_submission").alias("last_submission"))
    known = F.col("visitor_id").isNotNull()
    out = per_visitor.groupBy("experiment").agg(
        X.count_where(known).alias("visitors"),
        X.count_where(known & F.col("first_click").isNotNull()).alias("clicked_visitors"),
        X.count_where(known & (F.col("last_submission") > F.col("first_click"))).alias("subscribed_visitors"),
        F.coalesce(F.sum(F.when(~known, F.col("clicks"))), F.lit(0)).alias("unidentified_clicks"))
    return out.select("experiment", "visitors", "clicked_visitors", "subscribed_visitors",
                      X.rate("subscribed_visitors", "clicked_visitors").alias("visitor_conversion_rate"),
                      "unidentified_clicks")


def audience_overlap(tracking: DataFrame, visits: DataFrame) -> DataFrame:
    """Pairs of experiments in which the same visitors clicked, and how much their audiences share.

    Visitors with the same set of experiments are counted together before pairs
    are formed, so the pairs grow with the different sets, not with the visitors.
    """
    clicks = tracking.where(X.is_click("kind") & F.col("experiment").isNotNull()).select(
        "experiment", "visit_id").distinct()
    seen = clicks.join(visits.select("visit_id", "visitor_id"), "visit_id").select("visitor_id", "experiment")
    sets = (seen.groupBy("visitor_id").agg(F.array_sort(F.collect_set("experiment")).alias("set"))
            .groupBy("set").agg(F.count("*").alias("visitors")))
    audience = sets.select(F.explode("set").alias("experiment"), "visitors").groupBy("experiment").agg(
        F.sum("visitors").alias("audience"))
    pairs = (sets.select(F.posexplode("set").alias("at", "experiment_a"), "set", "visitors")
             .select("experiment_a", F.explode(F.expr("slice(set, at + 2, size(set))")).alias("experiment_b"), "visitors")
             .groupBy("experiment_a", "experiment_b").agg(F.sum("visitors").alias("shared_visitors")))
    size = lambda side: audience.select(F.col("experiment").alias(f"experiment_{side}"),
                                        F.col("audience").alias(f"audience_{side}"))
    both = pairs.join(size("a"), "experiment_a").join(size("b"), "experiment_b")
    union = F.col("audience_a") + F.col("audience_b") - F.col("shared_visitors")
    return both.select("experiment_a", "experiment_b", "audience_a", "audience_b", "shared_visitors",
                       X.rate("shared_visitors", union).alias("overlap"))


def link_visits(tracking: DataFrame, visits: DataFrame) -> DataFrame:
    """The person behind every visit: visits that share a browser or an address, also through others.

    Returns ``visit_id`` and ``person_id``, the smallest visit of the person.  The graph has
    browsers for nodes, not visits (one without a browser stands for itself), and only those
    that share an address.  All who share one are linked to its first browser, so an address
    that very many left costs one link for each, not one for each pair.
    """
    known = visits.groupBy("visit_id").agg(F.min("visitor_id").alias("_first"), F.max("visitor_id").alias("_last"))
    browser = lambda visitor: F.concat(F.lit("1"), F.col(visitor).cast("string"))
    seen = settle(tracking.where("visit_id is not null").select("visit_id").distinct().join(known, "visit_id", "left").select(
        "visit_id", F.coalesce(browser("_first"), F.concat(F.lit("0"), "visit_id")).alias("browser"),
        (F.col("_first") != F.col("_last")).alias("_several")), "visits")
    key = X.address_key("email")
    left = tracking.where(X.is_submission("kind") & F.col("visit_id").isNotNull() & X.is_valid_email(key)).select(
        "visit_id", key.alias("address")).distinct()
    left = settle(left.join(seen, "visit_id").select("address", "browser").distinct(), "addresses")
    shared = left.groupBy("address").agg(F.min("browser").alias("_first"), F.count("*").alias("_browsers")).where("_browsers > 1")
    links = left.join(shared, "address").select(F.col("browser").alias("a"), F.col("_first").alias("b"))
    several = seen.where("_several")
    if not several.isEmpty():
        links = links.unionAll(visits.join(several, "visit_id").select(F.col("browser").alias("a"), browser("visitor_id").alias("b")))
    roots = connected_components(links).withColumnRenamed("node", "browser")
    own = seen.groupBy("browser").agg(F.min("visit_id").alias("_own"))
    linked = settle(roots.join(own, "browser"), "linked")
    people = linked.join(linked.groupBy("root").agg(F.min("_own").alias("_person")), "root").select("browser", "_person")
    return seen.join(own.join(people, "browser", "left"), "browser").select(
        "visit_id", F.coalesce("_person", "_own").alias("person_id"))


def stored_records(tracking: DataFrame, event_log: DataFrame, requests: DataFrame) -> DataFrame:
    """The records of all three tracking paths, one for each event, with the address that each holds."""
    columns = ["event_id", "ts", "experiment", "visit_id", "stored_address"]
    sources = {"tracking": tracking.withColumn("stored_address", F.col("email")),
               "event_log": event_log.select("*", F.col("name").alias("experiment"), F.col("content").alias("stored_address")),
               "requests": requests.withColumn("stored_address", X.json_string_field("body", "email"))}
    return reduce(DataFrame.unionAll, [rows.select(F.lit(name).alias("source"), *columns).distinct()
                                       for name, rows in sources.items()])


def subscriber_data(records: DataFrame, asked: DataFrame) -> DataFrame:
    """All that is stored about the people who ask with their ``email``: an answer for each address.

    A record belongs to an address if it holds it, or if its visit has a record that
    does.  Other people's addresses in the same visit are left out.
    """
    people = asked.select(X.address_key("email").alias("address")).where("address like '%@%'").distinct()
    key = X.address_key("stored_address")
    keyed = records.withColumn("_key", F.when(F.contains("stored_address", F.lit("@")), key))
    # Records are found by their visit, or without one by their own address, so one join finds all.
    alone = F.isnull("visit_id").alias("_alone")
    owned = keyed.join(people, F.col("_key") == F.col("address")).select(
        "address", F.coalesce("visit_id", "address").alias("_found_by"), alone).distinct()
    placed = keyed.select("source", "event_id", "ts", "experiment", "stored_address",
                          F.coalesce("visit_id", "_key").alias("_found_by"), alone)
    return placed.join(owned, ["_found_by", "_alone"]).select(
        "address", "source", "event_id", "ts", "experiment", F.when(~F.col("_alone"), F.col("_found_by")).alias("visit_id"),
        F.when(key == F.col("address"), F.col("stored_address")).alias("stored_address"))


# Expected results as SQL (DuckDB, over views named after the feeds).

VISITOR_FUNNEL_SQL = """
WITH t AS (SELECT DISTINCT event_id, ts, experiment, visit_id, kind FROM tracking WHERE experiment IS NOT NULL),
j AS (SELECT t.*, v.visitor_id FROM t LEFT JOIN visits v ON v.visit_id = t.visit_id),
p AS (SELECT experiment, visitor_id, count(*) FILTER (WHERE kind = 'buy_click') AS clicks,
             min((ts, event_id)) FILTER (WHERE kind = 'buy_click') AS c,
             max((ts, event_id)) FILTER (WHERE kind = 'email_submission') AS s
      FROM j GROUP BY ALL)
SELECT experiment, count(visitor_id) AS visitors,
       count(*) FILTER (WHERE visitor_id IS NOT NULL AND c IS NOT NULL) AS clicked_visitors,
       count(*) FILTER (WHERE visitor_id IS NOT NULL AND c IS NOT NULL AND s IS NOT NULL AND s > c) AS subscribed_visitors,
       subscribed_visitors / nullif(clicked_visitors, 0) AS visitor_conversion_rate,
       coalesce(sum(clicks) FILTER (WHERE visitor_id IS NULL), 0) AS unidentified_clicks
FROM p GROUP BY experiment
"""

AUDIENCE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT experiment, visitor_id FROM tracking JOIN visits USING (visit_id)
           WHERE kind = 'buy_click' AND experiment IS NOT NULL),
n AS (SELECT experiment, count(*) AS n FROM a GROUP BY experiment)
SELECT x.experiment AS experiment_a, y.experiment AS experiment_b, nx.n AS audience_a, ny.n AS audience_b,
       count(*) AS shared_visitors, count(*) / (nx.n + ny.n - count(*)) AS overlap
FROM a x JOIN a y ON x.visitor_id = y.visitor_id AND x.experiment < y.experiment
JOIN n nx ON nx.experiment = x.experiment JOIN n ny ON ny.experiment = y.experiment
GROUP BY x.experiment, y.experiment, nx.n, ny.n
"""
