"""Benchmark passages in training text, found through a positional inverted index.

Documents are packed into segments of bounded size.  A segment lists, for every
word, the places where it stands; a phrase is found by intersecting those lists,
each shifted by the word's offset in the phrase, from the rarest word on.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.sources.scratch import passing, settle

#: Words of a segment, beyond which a new one begins; bounds a task's memory.
SEGMENT_WORDS = 2_000_000
#: Words of the searched items that are sent to the tasks at once.
BLOCK_WORDS = 1_000_000
#: Free places between two documents of a segment.
GAP = 32

INDEX_SCHEMA = "segment long, term binary, postings binary, doc_id long, words array<int>"

#: Letters, digits and everything beyond ASCII stay, in lower case; the rest parts words.
_FOLD = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80
              else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case (ASCII letters only are folded)."""
    return text.encode().translate(_FOLD).split() if text else []


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs(doc_id, text)``: one row per segment and word.

    ``postings`` holds the word's places in the segment as 32-bit integers.  A
    row without a word lists a document of the segment: its id, and the place of
    its first word with the number of its words.  ``GAP`` free places lie between
    two documents.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = (TaskContext.get().partitionId() << 32)
        codes: defaultdict[bytes, int] = defaultdict()
        codes.default_factory = codes.__len__
        ids, sizes, parts, filled = [], [], [], 0

        def pack() -> Iterator[pa.RecordBatch]:
            size = np.array(sizes, np.int64)
            first = np.cumsum(size + GAP) - size - GAP
            code = np.concatenate(parts) if parts else np.empty(0, np.int64)
            place = np.arange(code.size) + np.repeat(GAP * np.arange(size.size), size)
            code = np.sort(code << 32 | place)
            ends = np.cumsum(np.bincount(code >> 32, minlength=len(codes)))
            postings = (code & 0xFFFFFFFF).astype(np.int32)
            offsets = np.concatenate(([0], ends * 4)).astype(np.int32)
            rows = len(codes)
            yield _batch(segment, rows, list(codes), pa.Array.from_buffers(
                pa.binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(postings)]), None, None)
            yield _batch(segment, size.size, None, None, ids,
                         np.stack((first, size), axis=1).astype(np.int32).tolist())

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_words(text.as_py())
                if filled and filled + len(words) > SEGMENT_WORDS:
                    yield from pack()
                    segment += 1
                    codes.clear()
                    ids, sizes, parts, filled = [], [], [], 0
                ids.append(doc_id)
                sizes.append(len(words))
                parts.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
                filled += len(words) + 1
        if ids:
            yield from pack()

    return settle(docs.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA), "postings")


def _batch(segment: int, rows: int, terms, postings, ids, words) -> pa.RecordBatch:
    columns = [pa.array(np.full(rows, segment, np.int64))]
    for values, kind in ((terms, pa.binary()), (postings, pa.binary()), (ids, pa.int64()),
                         (words, pa.list_(pa.int32()))):
        columns.append(pa.nulls(rows, kind) if values is None
                       else values if isinstance(values, pa.Array) else pa.array(values, kind))
    return pa.RecordBatch.from_arrays(columns, ["segment", "term", "postings", "doc_id", "words"])


def places(lists: list[np.ndarray], slop: int = 0) -> tuple[np.ndarray, int]:
    """Where a phrase's rarest word stands whenever the phrase occurs, and which word that is.

    ``lists`` has the sorted places of each of its words.  With ``slop``, every word
    may stand up to that many places off where the rarest one would have it.
    """
    order = sorted(range(len(lists)), key=lambda i: lists[i].size)
    rarest = order[0]
    found = lists[rarest]
    for i in order[1:]:
        if not found.size:
            break
        wanted = found + (i - rarest)
        at = np.searchsorted(lists[i], wanted - slop)
        nearest = lists[i][np.minimum(at, lists[i].size - 1)]
        found = found[np.abs(nearest - wanted) <= slop]
    return found, rarest


def _blocks(items: DataFrame) -> Iterator[list[tuple[int | None, list[bytes]]]]:
    """The items' words in blocks of bounded size."""
    block, filled = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        block.append((item_id, split_words(text)))
        filled += len(block[-1][1])
        if filled >= BLOCK_WORDS:
            yield block
            block, filled = [], 0
    yield block


_FOUND = pa.schema([("segment", pa.int64()), ("place", pa.int64()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
                    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                    ("items", pa.list_(pa.int64())), ("near_items", pa.list_(pa.int64()))])


def _search(index: DataFrame, items: list[tuple[int | None, list[bytes]]], window: int, slop: int) -> DataFrame:
    """What the documents share with a block of items, written to the shared folder."""
    spark = index.sparkSession
    terms = sorted({w for _, words in items for w in words})
    wanted = spark.createDataFrame(pa.table({"term": pa.array(terms, pa.binary())}))
    # A block has about BLOCK_WORDS words, so its terms can be broadcast.
    needed = index.where("term is null").unionAll(
        index.where("term is not null").join(F.broadcast(wanted), "term", "left_semi").select(*index.columns))
    sent = spark.sparkContext.broadcast(items)

    def search(rows: pa.Table) -> pa.Table:
        docs = rows.filter(rows["term"].is_null())
        first, size = docs["words"].combine_chunks().flatten().to_numpy().astype(np.int64).reshape(-1, 2).T
        order = np.argsort(first)
        first, size, ids = first[order], size[order], docs["doc_id"].combine_chunks().take(pa.array(order))
        held = rows.filter(rows["term"].is_valid())
        lists = {t: np.frombuffer(p, np.int32).astype(np.int64)
                 for t, p in zip(held["term"].to_pylist(), held["postings"].to_pylist())}
        starts, lengths, exact, near = [], [], defaultdict(set), defaultdict(set)
        owner = lambda place: (np.searchsorted(first, place, "right") - 1).tolist()
        for item_id, all_words in sent.value:
            for i in range(max(1, len(all_words) - window + 1) if all_words else 0):
                words = all_words[i:i + window]
                if any(w not in lists for w in words):
                    continue
                own = [lists[w] for w in words]
                close, rarest = places(own, slop)
                for d in set(owner(close)):
                    near[d].add(item_id)
                if not close.size:
                    continue
                hit = (places(own)[0] if slop else close) - rarest
                for d in set(owner(hit)):
                    exact[d].add(item_id)
                starts.append(hit)
                lengths.append(np.full(hit.size, len(words)))
        spans = [[] for _ in range(len(ids))]
        if starts:
            begin, length = np.concatenate(starts), np.concatenate(lengths)
            for d, s, n in set(zip(owner(begin), begin.tolist(), length.tolist())):
                spans[d].append((s - int(first[d]), s - int(first[d]) + n))
        known = lambda found: [sorted(x for x in found.get(d, ()) if x is not None) for d in range(len(ids))]
        columns = [np.full(first.size, rows["segment"][0].as_py()), first, ids, size, [_merged(s) for s in spans],
                   known(exact), known(near)]
        return pa.table([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, _FOUND)],
                        schema=_FOUND)

    found = settle(needed.groupBy("segment").applyInArrow(
        search, "segment long, place long, doc_id long, n_words long, "
                "spans array<struct<start:long,stop:long>>, items array<long>, near_items array<long>"), "found")
    sent.destroy()
    return found


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, stop in sorted(spans):
        if out and start <= out[-1]["stop"]:
            out[-1]["stop"] = max(out[-1]["stop"], stop)
        else:
            out.append({"start": start, "stop": stop})
    return out


#: Words covered by possibly overlapping spans.
_COVERED = """aggregate(array_sort(spans), struct(0L as n, 0L as stop),
    (a, s) -> struct(a.n + greatest(0L, s.stop - greatest(a.stop, s.start)) as n, greatest(a.stop, s.stop) as stop),
    a -> a.n)"""


def find_passages(index: DataFrame, items: DataFrame, window: int = 10, slop: int = 2) -> DataFrame:
    """What every indexed document shares with ``items(item_id, text)``.

    Returns ``doc_id``, ``n_words``, ``spans`` (word ranges that repeat ``window``
    consecutive words of an item, or the whole of a shorter one), ``n_hit`` (words
    in them), ``items`` (ids of those items) and ``near_items`` (also items whose
    window occurs with words up to ``slop`` places off).  Every indexed row comes
    back once, also if its text is null or empty or its id repeats; items without
    words match nothing, and an item without an id marks words but isn't listed.
    The items are read in blocks of bounded size, so there may be any number; each
    block's result is written, and all are combined at the end.
    """
    if not 0 <= 2 * slop < GAP:
        raise ValueError(f"slop must be from 0 to {(GAP - 1) // 2}")
    parts = [_search(index, block, window, slop) for block in _blocks(items)]
    found = parts[0] if len(parts) == 1 else reduce(DataFrame.unionAll, parts).groupBy("segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        *[F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near_items")])
    return found.select("doc_id", "n_words", "spans", F.expr(_COVERED).alias("n_hit"),
                        F.array_distinct("items").alias("items"),
                        F.array_distinct("near_items").alias("near_items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that repeat a passage of ``items``.

    Rows that share an id share the verdict.
    """
    with passing(docs.sparkSession):
        found = find_passages(build_index(docs), items, window, slop=0).where("n_hit > 0")
        bad = settle(found.select(F.col("doc_id").alias("_id")).distinct(), "contaminated", keep=True)
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]), "left_anti")
