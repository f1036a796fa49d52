"""Sinks shared by the streaming jobs.

* Append outputs use the Parquet file sink, whose commit log makes every
  micro-batch land exactly once across restarts.
* Complete outputs (small aggregate tables) are written whole per batch, each as a
  new version of the result table, so that it can be read at any moment.
* Update outputs are kept as a change log: each micro-batch's changed rows are
  written to ``<path>/period=<p>/batch_id=<n>/run=<run>``; the current table is the
  latest row per key.  A batch that is replayed after a restart is stored again beside
  what the stopped run wrote of it: the rows are the same, so the table is too.
  :func:`compact_changes` reduces the older batches to such rows, in a versioned table
  in the same folder that says which batches it stands for.
"""

from __future__ import annotations

import time
from collections import deque
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from demandlens.sources import versions
from demandlens.sources.tables import RUN, folder_names, remove_own_folder

BATCH_ID = "batch_id"
RUN_ID = "run"
# Micro-batches are kept in periods, which are compacted as a whole.
PERIOD = "period"
PERIOD_BATCHES = 1000
# Refresh periods of the live views: the admin tiles re-read every second and
# the dashboard listings every five seconds.
COUNTER_REFRESH = "1 second"
LISTING_REFRESH = "5 seconds"


def with_trigger(writer: DataStreamWriter, live: bool, interval: str) -> DataStreamWriter:
    """A processing-time trigger when live; otherwise process what is available and stop."""
    return writer.trigger(processingTime=interval) if live else writer.trigger(availableNow=True)


def append_files(df: DataFrame, path: str, checkpoint: str, live: bool, interval: str,
                 partition_by: Sequence[str] = ()) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, live, interval).start()


def replace_table(df: DataFrame, path: str, checkpoint: str, live: bool, interval: str,
                  reader_seconds: float = 600) -> StreamingQuery:
    """Complete mode: every micro-batch is a new version of the whole (small) result table.

    Read it with :func:`demandlens.sources.versions.read`.  The versions of this run are
    deleted when they have been out of date for ``reader_seconds``.
    """
    made: deque[tuple[float, versions.Version]] = deque()

    def write(batch: DataFrame, batch_id: int) -> None:
        version, now = versions.write(batch, path), time.monotonic()
        made.append((now, version))
        while len(made) > 1 and made[1][0] < now - reader_seconds:
            versions.remove_own(batch.sparkSession, path, made.popleft()[1])

    writer = (df.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, live, interval).start()


def write_changes(changed: DataFrame, path: str, batch_id: int) -> None:
    """Add a micro-batch's changed rows to a change log."""
    batch = f"{path}/{PERIOD}={batch_id // PERIOD_BATCHES}/{BATCH_ID}={batch_id}"
    changed.write.mode("append").parquet(f"{batch}/{RUN_ID}={RUN}")


def _batches(spark: SparkSession, path: str, after: int) -> dict[int, str]:
    """The folders of a change log's batches with a number above ``after``."""
    periods = [p for p in folder_names(spark, path) if p.startswith(f"{PERIOD}=")
               and int(p.partition("=")[2]) >= after // PERIOD_BATCHES]
    names = [f"{p}/{b}" for p in periods for b in folder_names(spark, f"{path}/{p}") if b.startswith(f"{BATCH_ID}=")]
    numbered = {int(name.rpartition("=")[2]): name for name in names}
    return {n: name for n, name in numbered.items() if n > after}


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a change log that count, each with its ``batch_id``.

    Rows from before the last compaction are there once for each key, those of a
    replayed batch once for each run that wrote it.
    """
    base = versions.current(spark, path)
    after = base.note.get(BATCH_ID, -1)
    recent = _batches(spark, path, after)
    parts = []
    if recent:
        parts.append(spark.read.option("basePath", path).parquet(*[f"{path}/{b}" for b in recent.values()]).drop(PERIOD, RUN_ID)
                     .withColumn(BATCH_ID, F.col(BATCH_ID).cast("long")))
    if base.folders:
        parts.append(versions.read(spark, path, version=base).withColumn(BATCH_ID, F.lit(after).cast("long")))
    return reduce(DataFrame.unionByName, parts)


def compact_changes(spark: SparkSession, path: str, keys: Sequence[str], stopped: bool = False) -> None:
    """Reduce a change log to the latest row per key, without changing its current table.

    The rows become a versioned table that replaces the batches by a single switch:
    an interrupted run changes nothing, and readers that started earlier go on with
    the old files until :func:`remove_compacted` is called.  The newest batch is left
    alone, as a restarted stream may write it again, unless the stream has ``stopped``
    with all its batches finished.
    """
    base = versions.current(spark, path)
    compacted = base.note.get(BATCH_ID, -1)
    through = max(_batches(spark, path, compacted), default=-1) - (not stopped)
    if through <= compacted:
        return
    log = read_changes(spark, path).where(F.col(BATCH_ID) <= through)
    versions.write(_latest(log, keys, [c for c in log.columns if c not in (*keys, BATCH_ID)]), path, base=base,
                   **{BATCH_ID: through})


def remove_compacted(spark: SparkSession, path: str, reader_seconds: float = 3600) -> list[str]:
    """Delete what compactions have replaced of this run's files, once no earlier reader uses it.

    Returns the folders of earlier runs that have been replaced too; whoever owns the
    log decides about them.
    """
    others = versions.remove_superseded(spark, path, reader_seconds)
    # Readers of the last ``reader_seconds`` began with this compaction or a later one.
    through = versions.current(spark, path, time.time() - reader_seconds).note.get(BATCH_ID, -1)
    for number, name in _batches(spark, path, -1).items():
        if number <= through:
            if folder_names(spark, f"{path}/{name}") == [f"{RUN_ID}={RUN}"]:
                remove_own_folder(spark, f"{path}/{name}")
            else:
                others.append(f"{path}/{name}")
    return others


def append_changes(df: DataFrame, path: str, checkpoint: str, live: bool, interval: str) -> StreamingQuery:
    """Update mode: every micro-batch's changed rows go to their own batch folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, path, batch_id)
    writer = (df.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, live, interval).start()


def _latest(log: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), BATCH_ID).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The current table of a change log: per key, the row of the highest batch."""
    return _latest(read_changes(spark, path), keys, values)


def run(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger, surfacing its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
