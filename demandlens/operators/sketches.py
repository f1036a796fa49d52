"""Approximate answers in bounded memory, for dashboards over very large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.functions import expressions as X
from demandlens.operators.events import interest_events

# HyperLogLog sketch size (log2 of the number of buckets).  2^14 buckets give a
# relative standard error of about 0.8%; small counts are kept as exact lists.
DEFAULT_LG_K = 14
# Counters of a frequent-items summary.
TRACKED_PRODUCTS = 12_000


def approx_distinct(df: DataFrame, by: str, column: str, out: str, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated number of distinct non-NULL ``column`` values per non-NULL ``by``.

    Every non-NULL ``by`` value present gets a row, 0 when all its values are
    NULL.  Each task builds one HyperLogLog sketch per key and only the
    sketches are shuffled, so memory per key is fixed whatever the data size.
    Small cardinalities stay in the sketch's exact list mode.
    """
    rows = df.where(F.col(by).isNotNull())
    # The sketch skips empty strings; a fixed prefix keeps '' a value of its own
    # without making any two values equal.
    sketch = F.hll_sketch_agg(F.concat(F.lit("v"), F.col(column).cast("string")), lg_k)
    return (rows.groupBy(by).agg(sketch.alias("_sk"))
            .select(by, F.hll_sketch_estimate("_sk").cast("long").alias(out)))


def approx_distinct_visits(tracking: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct visits per experiment."""
    return approx_distinct(tracking.select("experiment", "visit_id"), "experiment", "visit_id",
                           "visits_estimate", lg_k)


def approx_distinct_subscribers(tracking: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Estimated distinct submitted addresses (as typed) per experiment."""
    subs = tracking.where(X.is_submission("kind") & F.col("email").isNotNull()).select("experiment", "email")
    return approx_distinct(subs, "experiment", "email", "subscribers_estimate", lg_k)


def approx_top_products(tracking: DataFrame, support: float = 0.01) -> DataFrame:
    """Products with at least ``support`` of all clicks that carry a product.

    The clicks go into a frequent-items summary with at most ``TRACKED_PRODUCTS``
    counters, one for each task, which are then merged.  Its counts are off by at most
    1/4000 of all clicks, so products just below ``support`` may be listed, but none
    below three quarters of it, and none above is missed.
    """
    clicks = interest_events(tracking, ["product_id"]).where(
        F.col("is_click") & F.col("product_id").isNotNull())
    listed = int(2 / support)
    summary = clicks.agg(F.count(F.lit(1)).alias("_total"), F.expr(
        f"approx_top_k(product_id, {listed}, {TRACKED_PRODUCTS})").alias("_top"))
    found = summary.select("_total", F.inline("_top").alias("product_id", "clicks_estimate"))
    return found.where(F.col("clicks_estimate") >= 0.875 * support * F.col("_total")).select("product_id", "clicks_estimate")
