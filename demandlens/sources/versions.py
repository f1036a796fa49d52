"""Tables that change by a single switch, so that nobody ever meets half a change.

A table is a folder.  Its rows lie in data folders (``write=<run>-<id>``), which are never
changed once a version lists them, by partition if the table has any.  A version is
a small numbered file in ``_versions`` that names the data folders of the table; the
highest number counts.  A writer writes new data folders beside the old ones and
then creates the next version.  So a reader that started earlier finishes on the
old files, and a writer that is stopped at any moment leaves the table as it was.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from demandlens.sources.tables import RUN, folder_times, remove_own_folder

VERSIONS = "_versions"
WRITE = "write"


class Version(NamedTuple):
    """What a table consists of.

    ``folders`` has the data folder of each partition (``day=2025-03-01``, or an empty
    name for a table without partitions), and ``note`` what the writer wants to keep
    with it.  A table that was never written is version 0 without folders.
    """

    number: int
    folders: dict[str, str]
    note: dict[str, int]


def _files(spark: SparkSession, path: str):
    """The file system of ``path`` and the class of its paths."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return paths(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), paths


def _version(spark: SparkSession, path: str, number: int) -> Version:
    files, paths = _files(spark, path)
    stream = files.open(paths(f"{path}/{VERSIONS}/{number:012d}"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(number, **json.loads(text))


def _numbers(spark: SparkSession, path: str) -> dict[int, float]:
    return {int(name): at for name, at in folder_times(spark, f"{path}/{VERSIONS}").items() if name.isdigit()}


def current(spark: SparkSession, path: str, at: float | None = None) -> Version:
    """The version that counts now, or counted at the time ``at``."""
    number = max((n for n, made in _numbers(spark, path).items() if at is None or made <= at), default=0)
    return _version(spark, path, number) if number else Version(0, {}, {})


def commit(spark: SparkSession, path: str, old: Version, folders: dict[str, str], **note: int) -> Version:
    """Make ``folders`` the table's content, in place of version ``old``.

    The version's file is written under another name and then renamed, which fails if
    somebody else has replaced ``old`` meanwhile; the table then stays as they left it.
    """
    jvm, paths = spark.sparkContext._jvm, _files(spark, path)[1]
    new = Version(old.number + 1, folders, note)
    draft = f"{path}/{VERSIONS}/.{uuid.uuid4().hex}"
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        paths(path).toUri() if "://" in path or path.startswith("file:") else paths(f"file://{path}").toUri(),
        spark.sparkContext._jsc.hadoopConfiguration())
    stream = _files(spark, path)[0].create(paths(draft), True)
    stream.write(json.dumps({"folders": folders, "note": note}).encode())
    stream.close()
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    files.rename(files.makeQualified(paths(draft)), files.makeQualified(paths(f"{path}/{VERSIONS}/{new.number:012d}")), options)
    return new


def write(rows: DataFrame, path: str, partition: str | None = None, replaced: Collection[str] | None = None,
          base: Version | None = None, **note: int) -> Version:
    """Make ``rows`` the content of a table, or of its partitions ``replaced`` (``day=2025-03-01``).

    A replaced partition that ``rows`` has nothing for is gone; the files of the others
    are kept and not read.  If ``rows`` were made from the table itself, name the version
    as ``base``: the write fails if somebody has changed the table since, instead of
    undoing their change.
    """
    spark = rows.sparkSession
    old = base or current(spark, path)
    folder = f"{WRITE}={RUN}-{uuid.uuid4().hex}"
    writer = rows.write.partitionBy(partition) if partition else rows.write
    writer.parquet(f"{path}/{folder}")
    new = ({name: folder for name in folder_times(spark, f"{path}/{folder}") if name.startswith(f"{partition}=")}
           if partition else {"": folder})
    kept = {} if replaced is None else {name: f for name, f in old.folders.items() if name not in replaced}
    return commit(spark, path, old, kept | new, **note)


def read(spark: SparkSession, path: str, schema: T.StructType | None = None, version: Version | None = None) -> DataFrame:
    """The rows of a table's current version, or of another one that is still stored."""
    folders = (version or current(spark, path)).folders
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"no table was written to {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema else spark.read
    rows = reader.option("basePath", path).parquet(*[f"{path}/{f}/{name}".rstrip("/") for name, f in folders.items()])
    return rows.select(schema.fieldNames()) if schema else rows.drop(WRITE)


def remove_superseded(spark: SparkSession, path: str, reader_seconds: float = 3600) -> list[str]:
    """Delete the files of this run that no version of the last ``reader_seconds`` lists.

    Call it when readers that started longer ago have finished.  Returns the folders of
    earlier runs that are as useless, with what interrupted writers left behind.  They
    are not touched: whoever owns the table decides about them.  No writer should have
    been at work for longer than ``reader_seconds``.
    """
    since = time.time() - reader_seconds
    numbers = _numbers(spark, path)
    newest = max(numbers, default=0)
    # A version counts until the next one is made.
    used = {(f, name) for n in numbers if n == newest or numbers.get(n + 1, since) > since
            for name, f in _version(spark, path, n).folders.items()}
    others = []
    for folder, changed in folder_times(spark, path).items():
        if not folder.startswith(f"{WRITE}=") or changed > since or (folder, "") in used:
            continue
        parts = {name for f, name in used if f == folder}
        for name in {n for n in folder_times(spark, f"{path}/{folder}") if "=" in n} - parts if parts else [""]:
            unused = f"{path}/{folder}/{name}".rstrip("/")
            if folder.startswith(f"{WRITE}={RUN}-"):
                remove_own_folder(spark, unused)
            else:
                others.append(unused)
    return others


def remove_own(spark: SparkSession, path: str, version: Version) -> None:
    """Delete a superseded version of a table without partitions, which the caller itself has written in this run."""
    files, paths = _files(spark, path)
    files.delete(paths(f"{path}/{VERSIONS}/{version.number:012d}"), False)
    files.delete(paths(f"{path}/{version.folders['']}"), True)
