"""Lines that many documents share, kept only in the first document that has them.

Lines travel as hashes, range-partitioned and sorted by hash, document and place.
Each task streams over its range and passes on the lines whose hash an earlier
document holds.  What comes back for a document is no text but a compressed
bitmap of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.sources.scratch import settle

#: Shorter lines may repeat: headings, list marks, closing brackets.
MIN_LENGTH = 10

_SPACE = b" \t\n\x0b\x0c\r"
_LINES = "high long, low long, doc_id long, mark long, n_lines int, place int"


def line_key(line: bytes, min_length: int = MIN_LENGTH) -> bytes | None:
    """What makes two lines equal: the line without outer white space and ASCII capitals.

    None if it has fewer than ``min_length`` characters.
    """
    key = line.strip(_SPACE).lower()
    long = len(key) >= 4 * min_length or len(key) >= min_length and len(key.decode("utf-8", "replace")) >= min_length
    return key if long else None


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """A row for every line that may not repeat, with its 128-bit hash."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, places, found, sizes = [], [], [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                lines = text.split(b"\n") if text else []
                keys = [(i, key) for i, line in enumerate(lines) if (key := line_key(line, min_length))]
                digests += [xxhash.xxh3_128_digest(key) for _, key in keys]
                places += [i for i, _ in keys]
                found.append(len(keys))
                sizes.append(len(lines))
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            owner = np.repeat(np.arange(len(found)), found)
            yield _batch(high, low, batch.column(0).take(pa.array(owner)), batch.column(2).take(pa.array(owner)),
                         np.array(sizes, np.int32)[owner], np.array(places, np.int32))

    return docs.select("doc_id", "text", F.xxhash64("text").alias("mark")).mapInArrow(hashed, _LINES)


def _batch(high, low, doc_id, mark, n_lines, place) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
    names = ("high", "low", "doc_id", "mark", "n_lines", "place")
    columns = (high, low, doc_id, mark, n_lines, place)
    return pa.RecordBatch.from_arrays(
        [c.cast(k) if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c, k) for c, k in zip(columns, kinds)],
        list(names))


def _later_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted lines, those whose hash an earlier document holds.

    The first hash of a task may have begun in the task before.  Its lines come
    back undecided, with their hash, and so does the first line of the last one.
    """
    opening = current = None
    last: pa.RecordBatch | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low = (batch.column(i).to_numpy() for i in (0, 1))
        ids = batch.column(2).fill_null(0).to_numpy()
        missing = batch.column(2).is_null().to_numpy(zero_copy_only=False)
        starts = np.concatenate(([True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
        if current and current[:2] == (high[0], low[0]):
            starts[0] = False
        opening = opening or (high[0], low[0])
        first = np.maximum.accumulate(np.where(starts, np.arange(high.size), -1))
        first_id, first_missing = ids[first], missing[first]
        if current:
            first_id[first < 0], first_missing[first < 0] = current[2:]
        undecided = (high == opening[0]) & (low == opening[1])
        wanted = undecided | (ids != first_id) | (missing != first_missing)
        out = batch.filter(pa.array(wanted))
        decided = pa.array(~undecided[wanted])
        yield _batch(*[pa.compute.if_else(decided, None, out.column(i)) for i in (0, 1)],
                     *[out.column(i) for i in range(2, 6)])
        if first[-1] >= 0:
            last = batch.slice(int(first[-1]), 1)
        current = (high[-1], low[-1], first_id[-1], first_missing[-1])
    if last is not None:
        yield _batch(*[last.column(i) for i in range(5)], pa.nulls(1, pa.int32()))


def _bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    out = []
    for n, places in zip(n_lines, dropped):
        keep = np.ones(n, bool)
        keep[places] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pd.Series(out, dtype=object)


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Which lines of ``docs(doc_id, text)`` stay when each is kept in one document only.

    Returns ``doc_id``, ``mark`` (the ``xxhash64`` of the text), ``n_lines``,
    ``n_dropped`` and ``keep``, a zlib-compressed bitmap with a bit for each line,
    for the documents that lose lines.  A line stays in the document with the
    smallest id, as often as it occurs there.  Documents without an id come last
    and count as one, as do rows that share an id; copies of a row share a bitmap.
    """
    document = F.asc_nulls_last("doc_id")
    ordered = _hashed_lines(docs, min_length).repartitionByRange("high", "low", document, "place").sortWithinPartitions(
        "high", "low", document, "place")
    found = settle(ordered.mapInArrow(_later_lines, _LINES), "lines")
    open_ = found.where("high is not null")
    # A task leaves at most two hashes open, so there are no more than twice the tasks.
    firsts = F.broadcast(open_.groupBy("high", "low").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id")).alias("first")))
    settled = open_.where("place is not null").join(firsts, ["high", "low"]).where(
        ~F.col("doc_id").eqNullSafe(F.col("first.doc_id")))
    columns = ["doc_id", "mark", "n_lines", "place"]
    dropped = found.where("high is null").select(*columns).unionAll(settled.select(*columns)).groupBy(
        "doc_id", "mark", "n_lines").agg(F.collect_set("place").alias("dropped"))
    return dropped.select("doc_id", "mark", "n_lines", F.size("dropped").alias("n_dropped"),
                          F.pandas_udf(_bitmap, "binary")("n_lines", "dropped").alias("keep"))


def _kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    out = []
    for own, packed in zip(text, keep):
        if packed is None:
            out.append(None)
            continue
        lines = own.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8), count=len(lines))
        out.append("\n".join([lines[i] for i in np.flatnonzero(bits)]))
    return pd.Series(out, dtype=object)


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` with each line only in the first document that has it, see :func:`keep_bitmaps`.

    Adds ``n_lines`` (before dropping) and ``n_dropped``, replacing columns of these
    names.  Lines end at line feeds; a null or empty text is one empty line and
    stays as it is, and a document may lose all its lines.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rows = docs.select(F.struct(*names).alias("row"), F.xxhash64("text").alias("own_mark"))
    maps = keep_bitmaps(docs, min_length).drop("n_lines")
    both = rows.join(maps, F.col("row.doc_id").eqNullSafe(maps["doc_id"]) & (F.col("own_mark") == maps["mark"]), "left")
    # Only texts that lose lines are sent to Python.
    kept = F.pandas_udf(_kept_text, "string")(F.when(F.col("keep").isNotNull(), F.col("row.text")), "keep")
    text = F.coalesce(kept, "row.text")
    return both.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names],
                       F.size(F.split(F.coalesce("row.text", F.lit("")), "\n")).cast("long").alias("n_lines"),
                       F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))
