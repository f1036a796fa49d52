"""Writing jobs: reruns append nothing twice, merges are idempotent, folders round-trip."""

import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from demandlens.plans import jobs
from demandlens.sources import schemas, versions
from demandlens.sources.scratch import passing, settle
from demandlens.sources.tables import append_event_log, read_event_log_folder, read_table
from tests.rows import tracking_df, tracking_rows


def test_append_keeps_every_row_and_doubles_on_repeat(spark, odd_dir):
    log = read_table(spark, odd_dir, "event_log")
    path = tempfile.mkdtemp(prefix="log-") + "/log"
    append_event_log(log, path)
    assert sorted(map(tuple, read_event_log_folder(spark, path).collect()), key=str) == sorted(
        map(tuple, log.collect()), key=str)
    append_event_log(log, path)
    assert read_event_log_folder(spark, path).count() == 2 * log.count()


def test_capture_rerun_appends_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="capture-")
    requests = read_table(spark, odd_dir, "requests")
    first = jobs.capture_requests(spark, requests, f"{root}/log", f"{root}/q").count()
    second = jobs.capture_requests(spark, requests, f"{root}/log", f"{root}/q")
    assert second.count() == first == second.select("event_id").distinct().count()
    quarantine = spark.read.schema(schemas.QUARANTINE).parquet(f"{root}/q")
    assert quarantine.count() == quarantine.select("event_id").distinct().count()
    assert quarantine.where(~F.col("reason").isin("http_error", "network_error")).count() == 0


def test_small_batches_skip_files_that_hold_none_of_their_ids(spark):
    path = tempfile.mkdtemp(prefix="ids-") + "/log"
    # Made-up log: two files of one day, whose ids lie between each other.
    log = spark.range(20_000).select(F.col("id").alias("event_id"), F.timestamp_seconds(F.col("id") % 86_400).alias("ts"),
                                     F.lit("v").alias("visit_id"), F.lit("exp0").alias("name"), F.lit("clicked buy").alias("content"))
    for third in (0, 1):
        append_event_log(log.where(F.col("event_id") % 3 == third).coalesce(1), path)

    def read_rows(batch):
        """What the batch repeats, and how many stored rows were read to find it."""
        stored = jobs._stored_ids(spark, path, schemas.EVENT_LOG, batch)
        repeated = {r[0] for r in stored.collect()} & {r[0] for r in batch.select("event_id").collect()}
        scan = stored._jdf.queryExecution().executedPlan().collectLeaves().head()
        return repeated, scan.metrics().get("numOutputRows").get().value()

    assert read_rows(log.where("event_id = 302")) == (set(), 0)
    repeated, rows = read_rows(log.where("event_id in (302, 303)"))
    assert repeated == {303} and 0 < rows <= 6_667
    many = log.where(F.col("event_id") < 3_000)
    assert many.count() > jobs.LOOKED_UP_IDS and len(read_rows(many)[0]) == 2_000


def test_merge_is_idempotent(spark, odd_dir):
    tracking = read_table(spark, odd_dir, "tracking")
    table = tempfile.mkdtemp(prefix="merge-") + "/t"
    cut = tracking.select(F.expr("percentile_approx(unix_micros(ts), 0.6)")).first()[0]
    early = tracking.where(F.unix_micros("ts") < cut)
    late = tracking.where(F.unix_micros("ts") >= cut - 86_400_000_000)
    jobs.load_clean_tracking(spark, early, table)
    once = sorted(map(tuple, jobs.merge_tracking_batch(spark, table, late).collect()), key=str)
    twice = sorted(map(tuple, jobs.merge_tracking_batch(spark, table, late).collect()), key=str)
    assert once == twice == sorted(map(tuple, tracking.distinct().collect()), key=str)


def test_counter_import_is_idempotent(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="counters-")
    stores, counters = read_table(spark, odd_dir, "stores"), read_table(spark, odd_dir, "counters")
    first = sorted(map(tuple, jobs.import_counters(spark, stores, counters, f"{root}/a").collect()), key=str)
    stored = versions.read(spark, f"{root}/a", schemas.COUNTERS)
    second = sorted(map(tuple, jobs.import_counters(spark, stores, stored, f"{root}/a").collect()), key=str)
    assert first == second
    table_a = sorted(map(tuple, stored.collect()), key=str)
    table_b = sorted(map(tuple, versions.read(spark, f"{root}/a", schemas.COUNTERS).collect()), key=str)
    assert table_a == table_b


def test_passing_tables_go_and_those_of_other_jobs_stay(spark):
    with ThreadPoolExecutor(1) as other_job, passing(spark):
        gone, kept = settle(spark.range(3), "gone"), settle(spark.range(4), "kept", keep=True)
        other = other_job.submit(settle, spark.range(5), "other").result()
        assert gone.count() == 3
    assert kept.count() == 4 and other.count() == 5
    with pytest.raises(Exception, match="FILE_NOT_EXIST|does not exist"):
        gone.collect()


def test_tasks_write_a_bounded_number_of_rows_and_each_event_once(spark, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 1_000, raising=False)
    monkeypatch.setattr(jobs, "MANY_COPIES", 3_000, raising=False)
    # Made-up events of one day; one of them was delivered 5,000 times.
    ids = spark.range(10_000).unionAll(spark.range(5_000).select(F.lit(7).cast("long"))).unionAll(spark.range(100))
    tracking = ids.select(F.col("id").alias("event_id"), F.timestamp_seconds("id").alias("ts"), F.lit("exp0").alias("experiment"),
                          F.lit("v").alias("visit_id"), F.lit("view").alias("kind"), F.lit(None).cast("string").alias("product_id"),
                          F.lit(None).cast("string").alias("email"), F.lit(None).cast("int").alias("delta"))
    table = jobs.load_clean_tracking(spark, tracking, tempfile.mkdtemp(prefix="load-") + "/t")
    assert sorted(r.event_id for r in table.select("event_id").collect()) == list(range(10_000))
    files = [r[0] for r in table.groupBy(F.input_file_name()).count().select("count").collect()]
    assert max(files) < 2_000 and len(files) > 5


def test_loads_read_their_rows_twice_and_merges_three_times(spark, monkeypatch):
    monkeypatch.setattr(jobs, "ROWS_PER_TASK", 300)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def delivered(first, last):
        """Made-up events of ten days, ten of them twice, and one without a time."""
        rows = [(i, i % 10 * 86_400, "exp0", "v", "view", None, None, None) for i in [*range(first, last), *range(first, first + 10)]]
        return [*tracking_rows(rows), (first - 1, None, "exp0", "v", "view", None, None, None)]

    path = tempfile.mkdtemp(prefix="reads-") + "/t"
    early, late = delivered(1, 1_000), delivered(801, 2_000)[:-1]
    table = jobs.load_clean_tracking(spark, tracking_df(spark, early).mapInArrow(counted, schemas.TRACKING), path)
    assert read.value == 2 * len(early) and sorted(r.event_id for r in table.collect()) == list(range(1_000))
    read.value = 0
    table = jobs.merge_tracking_batch(spark, path, tracking_df(spark, late).mapInArrow(counted, schemas.TRACKING))
    assert read.value == 3 * len(late)
    assert sorted(map(tuple, table.collect()), key=str) == sorted(set(early) | set(late), key=str)


def test_erasure_compares_only_rows_with_an_address(spark, monkeypatch):
    rows = tracking_rows([(i, i, "exp0", "v", "view", None, f"a{i}@example.com" if i < 5 else None, None) for i in range(3_000)])
    path = tempfile.mkdtemp(prefix="erase-") + "/t"
    jobs.load_clean_tracking(spark, tracking_df(spark, rows), path)
    written, write = [], versions.write
    monkeypatch.setattr(jobs.versions, "write", lambda df, *args: written.append(df) or write(df, *args))
    asked = spark.createDataFrame([("A1@example.com",)], "email string")
    left = jobs.erase_addresses(spark, path, asked)
    assert left.count() == 3_000 and left.where("email is not null").count() == 4
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "isnotnull(email" in plan.split("Join LeftOuter")[1]


def test_an_import_parses_its_lines_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="lines-")
    # Made-up log lines: repeated ones, one without any field and one that was cut off.
    lines = ['{"event_id":1,"name":"exp0","content":""}'] * 3 + ["{}", '{"event_id":2', '{"event_id":2']
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{root}/lines")
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **options: plans.append(
        self._df._jdf.queryExecution().optimizedPlan().toString()) or write(self, *args, **options))
    log = jobs.import_json_log(spark, f"{root}/lines", f"{root}/log", f"{root}/aside")
    assert sorted(map(tuple, log.collect()), key=str) == [(1, None, None, "exp0", ""), (None,) * 5]
    assert [r.value for r in spark.read.parquet(f"{root}/aside").collect()] == ['{"event_id":2']
    assert sum(" text" in plan for plan in plans) == 1
