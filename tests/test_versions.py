"""Versioned tables: readers finish, and a writer stopped anywhere loses nothing."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from demandlens.plans import jobs
from demandlens.sources import versions
from tests.rows import FUNNEL, tracking_df, tracking_rows


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


class Stopped(Exception):
    """Stands for a lost driver."""


@pytest.fixture
def table(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/table"
    jobs.load_clean_tracking(spark, tracking_df(spark, FUNNEL), path)
    return path


def late_batch(spark):
    """Made-up rows: one on a new day, and a stored event moved to another day."""
    day = 86_400
    return tracking_df(spark, tracking_rows([(90, day, "exp0", "v9", "buy_click", "p1", None, None),
                                             (13, 2 * day, "exp0", "v5", "view", None, None, None)]))


@pytest.mark.parametrize("change", ["merge", "erase"])
@pytest.mark.parametrize("step", ["data", "switch"])
def test_a_stopped_change_can_be_repeated(spark, table, monkeypatch, change, step):
    def run():
        if change == "merge":
            return jobs.merge_tracking_batch(spark, table, late_batch(spark))
        return jobs.erase_addresses(spark, table, spark.createDataFrame([("A@example.com ",)], "email string"))

    def stop(*args, **kwargs):
        raise Stopped

    before = jobs.read_clean_tracking(spark, table)
    stored = rows(before)
    with monkeypatch.context() as patched:
        patched.setattr(versions, "write" if step == "data" else "commit", stop)
        with pytest.raises(Stopped):
            run()
    assert rows(jobs.read_clean_tracking(spark, table)) == stored
    after = rows(run())
    assert after != stored and len(after) == len(stored) + (change == "merge")
    assert rows(before) == stored and rows(run()) == after
    assert versions.remove_superseded(spark, table, reader_seconds=0) == []
    assert rows(jobs.read_clean_tracking(spark, table)) == after
    if change == "erase":
        files = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").parquet(table)
        assert files.where("email = 'a@example.com'").count() == 0 and files.where("email = 'b@example.com'").count() == 1


def test_files_of_earlier_runs_are_named_and_not_touched(spark, table, monkeypatch):
    before = jobs.read_clean_tracking(spark, table)
    stored = rows(before)
    old = {f"{table}/{folder}/{day}" for day, folder in versions.current(spark, table).folders.items()}
    monkeypatch.setattr(versions, "RUN", "later")
    jobs.erase_addresses(spark, table, spark.createDataFrame([("a@example.com",)], "email string"))
    left = {f"{table}/{folder}/{day}" for day, folder in versions.current(spark, table).folders.items()}
    unused = versions.remove_superseded(spark, table, reader_seconds=0)
    assert unused and all(any(day.startswith(f) for f in unused) for day in old - left)
    assert rows(before) == stored
    jobs.erase_addresses(spark, table, spark.createDataFrame([("b@example.com",)], "email string"))
    assert versions.remove_superseded(spark, table) == []
    kept = len(list(Path(table).glob("write=later*")))
    versions.remove_superseded(spark, table, reader_seconds=0)
    assert len(list(Path(table).glob("write=later*"))) == kept - 1 and rows(before) == stored


def test_only_replaced_partitions_are_written(spark, table):
    old = versions.current(spark, table).folders
    jobs.merge_tracking_batch(spark, table, late_batch(spark).where("event_id = 90"))
    new = versions.current(spark, table).folders
    assert set(new) - set(old) == {"day=2024-01-02"} and all(new[day] == folder for day, folder in old.items())


def test_of_two_writers_one_must_try_again(spark, table):
    old = versions.current(spark, table)
    versions.commit(spark, table, old, old.folders)
    with pytest.raises(Exception, match="FileAlreadyExists"):
        versions.commit(spark, table, old, {})
    assert versions.current(spark, table).folders == old.folders


def test_a_change_made_meanwhile_is_not_undone(spark, table, monkeypatch):
    read, batch = versions.read, late_batch(spark)
    monkeypatch.setattr(jobs.versions, "read", lambda *args: [read(*args), monkeypatch.undo(), jobs.erase_addresses(
        spark, table, spark.createDataFrame([("a@example.com",)], "email string"))][0])
    with pytest.raises(Exception, match="FileAlreadyExists"):
        jobs.merge_tracking_batch(spark, table, batch)
    assert jobs.read_clean_tracking(spark, table).where("email = 'a@example.com'").count() == 0
    assert jobs.merge_tracking_batch(spark, table, batch).where("event_id = 90").count() == 1


def test_tables_without_partitions(spark):
    path = tempfile.mkdtemp(prefix="versions-") + "/plain"
    first = versions.write(spark.range(3), path)
    reader = versions.read(spark, path)
    versions.write(spark.range(5).withColumn("x", F.lit("y")), path, seen=7)
    assert reader.count() == 3 and versions.read(spark, path).count() == 5 and versions.current(spark, path).note == {"seen": 7}
    versions.remove_own(spark, path, first)
    assert versions.read(spark, path).count() == 5
    with pytest.raises(FileNotFoundError):
        versions.read(spark, f"{path}-none")
    assert versions.read(spark, f"{path}-none", spark.range(1).schema).count() == 0


def test_a_merge_writes_only_days_that_change(spark, table):
    batch = late_batch(spark).unionAll(tracking_df(spark, FUNNEL).where("event_id <> 13"))
    jobs.merge_tracking_batch(spark, table, batch)
    merged = versions.current(spark, table)
    jobs.merge_tracking_batch(spark, table, batch)
    assert versions.current(spark, table) == merged
    # Made-up correction: a value moves to the next column.
    moved = tracking_df(spark, tracking_rows([(90, 86_400, "exp0", "v9", "buy_click", None, "p1", None)]))
    assert jobs.merge_tracking_batch(spark, table, moved).where("email = 'p1' and product_id is null").count() == 1
    new = versions.current(spark, table).folders
    assert {day for day in new if new[day] != merged.folders[day]} == {"day=2024-01-02"}
