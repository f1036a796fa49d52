"""Physical plans: no Python in the batch queries, pushed filters, broadcast of the dictionary."""

import pytest

from demandlens.plans import batch


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [name for name in dir(batch) if not name.startswith("_") and callable(getattr(batch, name))
         and getattr(batch, name).__module__ == batch.__name__]


@pytest.mark.parametrize("name", BATCH)
def test_batch_queries_run_on_the_jvm(spark, sf_small, name):
    plan = _plan(getattr(batch, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, name


def test_kind_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(batch.attribute_signups(spark, sf_small))
    assert "PushedFilters: [In(kind" in plan or "PushedFilters: [IsNotNull(experiment)" in plan
    assert "email" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_dictionary_is_broadcast(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(batch.remap_with_fallback(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan


def test_counts_read_only_the_columns_they_need(spark, sf_small):
    plan = _plan(batch.conversion_rate(spark, sf_small))
    read = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "email" not in read and "visit_id" not in read


def test_frequent_products_are_found_without_gathering_all_products(spark, sf_small):
    assert "Window" not in _plan(batch.approx_top_products(spark, sf_small))


SLICED = ["attribute_signups", "unconverted_clicks", "visit_stage_history", "signup_delay", "double_click_report",
          "running_quantity", "quantity_at_click", "demanded_units_by_product", "conversion_rate_by_product"]


@pytest.mark.parametrize("name", SLICED)
def test_sliced_scans_shuffle_the_feed_once(spark, sf_small, name):
    """The slice summaries reuse the row shuffles instead of scanning and shuffling again."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(batch, name)(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("ReusedExchange") >= 2
    # One narrow scan for the per-visit counts, one for each side (normal and hot visits).
    assert plan.count("FileScan parquet") <= 3


def test_funnel_report_reads_tracking_once(spark, sf_small):
    from demandlens.plans import jobs
    from demandlens.sources.tables import read_table
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(jobs.experiment_funnel(read_table(spark, sf_small, "tracking")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan parquet") == 1
    assert "SortAggregate" not in plan
