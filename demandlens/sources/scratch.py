"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from demandlens.session import scratch_path
from demandlens.sources.tables import remove_own_folder

# The tables of the innermost passing block.  Each thread has its own, as jobs may share a session.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def settle(df: DataFrame, label: str, keep: bool = False, by: str | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and return the written table.

    What follows reads files instead of recomputing ``df``, so a lost executor
    costs a re-read and every reader sees the same rows.  With ``keep`` the table
    outlives a surrounding :func:`passing` block.  Filters on the column ``by`` then
    read only the files with the wanted values; it must have few.
    """
    path = scratch_path(df.sparkSession, label)
    passing_tables = _passing.get()
    if passing_tables is not None and not keep:
        passing_tables.append(path)
    df.write.option("compression", "zstd").parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def passing(spark: SparkSession) -> Iterator[None]:
    """Delete the tables settled inside the block when it ends, to free their room early."""
    tables: list[str] = []
    outer = _passing.set(tables)
    try:
        yield
    finally:
        _passing.reset(outer)
        for path in tables:
            remove_own_folder(spark, path)
