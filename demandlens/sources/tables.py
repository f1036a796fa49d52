"""Readers and writers for the feeds, always with a fixed schema."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.sources import schemas

# Stands in the names of folders that this process writes, so that it can tell them from those of others.
RUN = uuid.uuid4().hex


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` (a file or a folder) with its fixed schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name)).select(schema.fieldNames())


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a feed as a stream of Parquet files with its fixed schema.

    A feed stored as one file is picked out of its folder with a glob filter;
    a feed stored as a folder of part files is streamed as it grows.
    """
    schema = schemas.TABLES[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    local = "://" not in path and not path.startswith("file:")
    if local and os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir).select(schema.fieldNames())
    return reader.parquet(path).select(schema.fieldNames())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def folder_times(spark: SparkSession, path: str) -> dict[str, float]:
    """What lies directly in the folder ``path``, with the time of its last change in seconds.

    ``path`` may be on any file system; nothing is in a folder that doesn't exist.
    """
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return ({entry.getPath().getName(): entry.getModificationTime() / 1000 for entry in fs.listStatus(hpath)}
            if fs.exists(hpath) else {})


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in the folder ``path``."""
    return list(folder_times(spark, path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the caller itself has made in this run."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def read_folder(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a folder written by these jobs with a fixed schema (partition columns included)."""
    return spark.read.schema(schema).format(fmt).load(path).select(schema.fieldNames())


# A partition folder can't tell '' from NULL, so the rows also keep the exact value.
EXACT = "_exact"
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Parquet files with a Bloom filter of their event ids, sized by how many there are.  One look-up
# in ten thousand finds an id that isn't there, so a batch of hundreds can still skip a file.
ID_FILTERS = {"parquet.bloom.filter.enabled#event_id": "true", "parquet.bloom.filter.fpp#event_id": "0.0001",
              "parquet.bloom.filter.adaptive.enabled": "true", "parquet.bloom.filter.candidates.number#event_id": "12",
              "parquet.bloom.filter.max.bytes": str(4 << 20)}


def with_exact(df: DataFrame, column: str) -> DataFrame:
    """``df`` ready to be partitioned by ``column`` without losing its empty values."""
    return df.withColumn(EXACT, F.col(column))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, column: str,
                     fmt: str = "parquet") -> DataFrame:
    """Read a folder partitioned by ``column`` that was written with :func:`with_exact`."""
    stored = T.StructType(schema.fields + [T.StructField(EXACT, T.StringType())])
    rows = spark.read.schema(stored).format(fmt).option("timestampFormat", JSON_TIMESTAMP).load(path)
    return rows.withColumn(column, F.col(EXACT)).select(schema.fieldNames())


def read_event_log_folder(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a log folder written by :func:`append_event_log`, partitioned by ``name``."""
    return read_partitioned(spark, path, schemas.EVENT_LOG, "name", fmt)


def append_event_log(log: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append log records to the log folder, partitioned by their tag.

    Records are only ever added: nothing is updated in place and nothing is
    deduplicated, so appending a batch twice stores every record twice.
    ``fmt`` may be ``parquet`` or ``json`` (JSON lines, like the logger's wire
    format).
    """
    (with_exact(log.select(schemas.EVENT_LOG.fieldNames()), "name")
        .write.mode("append").partitionBy("name").format(fmt).options(timestampFormat=JSON_TIMESTAMP, **ID_FILTERS)
        .save(path))
