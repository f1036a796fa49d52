"""The documents that match a query text best, by an inverted index with block maxima.

Documents are packed into segments of bounded size.  For every term a segment has
a list of its documents, compressed in blocks, with an upper bound on what a block
can add to a score.  Lists are read from the most valuable on.  As soon as all
others together can't lift a new document into the best ones, they serve only to
complete the scores of documents already found, and blocks whose bound is too low
for that are never decompressed.  The best of all segments are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.llm.decontamination import split_words
from demandlens.sources.scratch import settle

#: Terms of a segment, beyond which a new one begins; bounds a task's memory.
SEGMENT_TERMS = 4_000_000
#: Documents of a compressed block.
BLOCK_DOCUMENTS = 128
#: Terms of the queries that are sent to the tasks at once.
QUERY_TERMS = 500_000

INDEX_SCHEMA = """segment long, term binary, documents long, terms long, heads binary, postings binary,
    doc_ids array<long>, lengths array<long>"""


def pack_numbers(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers in as many bytes as they need, seven bits in each, and where each ends."""
    size = 1 + sum((values >= 1 << 7 * k).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(size)
    out = np.zeros(int(ends[-1]) if ends.size else 0, np.uint8)
    for k in range(5):
        rows = np.flatnonzero(size > k)
        out[ends[rows] - size[rows] + k] = values[rows] >> 7 * k & 127 | (size[rows] > k + 1) << 7
    return out, ends


def unpack_numbers(data: np.ndarray) -> np.ndarray:
    ends = np.flatnonzero(data < 128)
    if ends.size == data.size:
        return data.astype(np.int64)
    starts = np.concatenate(([0], ends[:-1] + 1))
    at = np.arange(data.size) - np.repeat(starts, ends - starts + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * at, starts)


def _segment(number: int, terms: list[bytes], ids: list[int | None], coded: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The index rows of a segment: one for each term, and one with its documents."""
    lengths = np.array([c.size for c in coded], np.int64)
    key = np.sort(np.concatenate(coded) << 32 | np.repeat(np.arange(lengths.size), lengths))
    first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))) if key.size else np.empty(0, np.int64)
    times = np.diff(np.append(first, key.size))
    term, doc = key[first] >> 32, key[first] & 0xFFFFFFFF
    held = np.bincount(term, minlength=len(terms))
    place = np.arange(doc.size) - np.repeat(np.cumsum(held) - held, held)
    opens = place % BLOCK_DOCUMENTS == 0
    step = np.where(opens, doc, np.diff(doc, prepend=0))
    packed, ends = pack_numbers(np.stack((step, times), axis=1).ravel())
    rows = np.flatnonzero(opens)
    stops = np.append(rows[1:], doc.size)
    size = ends[2 * stops - 1] if rows.size else rows
    term_end = size[np.cumsum(-(-held // BLOCK_DOCUMENTS)) - 1] if rows.size else rows
    begin = np.concatenate(([0], term_end[:-1])) if rows.size else rows
    heads = np.stack((doc[stops - 1], np.maximum.reduceat(times, rows), np.minimum.reduceat(lengths[doc], rows),
                      size - begin[term[rows]]), axis=1) if rows.size else np.empty((0, 4), np.int64)
    binary = lambda data, stop: pa.Array.from_buffers(pa.binary(), len(terms), [
        None, pa.py_buffer(np.concatenate(([0], stop)).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    blocks = np.cumsum(-(-held // BLOCK_DOCUMENTS))
    yield _rows(number, len(terms), term=pa.array(terms, pa.binary()), documents=pa.array(held),
                heads=binary(heads, blocks * 32), postings=binary(packed, term_end))
    yield _rows(number, 1, documents=pa.array([int((lengths > 0).sum())]), terms=pa.array([int(lengths.sum())]),
                doc_ids=pa.array([ids], pa.list_(pa.int64())), lengths=pa.array([lengths.tolist()], pa.list_(pa.int64())))


def _rows(number: int, rows: int, **columns: pa.Array) -> pa.RecordBatch:
    kinds = {"segment": pa.int64(), "term": pa.binary(), "documents": pa.int64(), "terms": pa.int64(),
             "heads": pa.binary(), "postings": pa.binary(), "doc_ids": pa.list_(pa.int64()),
             "lengths": pa.list_(pa.int64())}
    columns["segment"] = pa.array(np.full(rows, number, np.int64))
    return pa.RecordBatch.from_arrays([columns.get(n, pa.nulls(rows, k)) for n, k in kinds.items()], list(kinds))


def build_index(docs: DataFrame) -> DataFrame:
    """The stored index of ``docs(doc_id, text)``.

    A row with a ``term`` lists the documents of a segment that hold it: ``heads``
    has four 64-bit numbers for each block (last document, most occurrences, least
    document length, end of its bytes) and ``postings`` the blocks.  A row without
    a term has the ids and lengths of the segment's documents.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, filled, ids, coded = TaskContext.get().partitionId() << 32, 0, [], []
        codes: defaultdict[bytes, int] = defaultdict()
        codes.default_factory = codes.__len__
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = split_words(text.as_py())
                if filled and filled + len(words) > SEGMENT_TERMS:
                    yield from _segment(number, list(codes), ids, coded)
                    codes.clear()
                    number, filled, ids, coded = number + 1, 0, [], []
                ids.append(doc_id)
                coded.append(np.fromiter(map(codes.__getitem__, words), np.int64, len(words)))
                filled += len(words) + 1
        if ids:
            yield from _segment(number, list(codes), ids, coded)

    return settle(docs.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA), "ranking")


class Collection:
    """What a score needs to know of all documents: how many there are, and how long."""

    def __init__(self, documents: int, terms: int):
        self.documents, self.terms = documents, terms

    def weight(self, holding: int) -> int:
        """The worth of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holding + 1)))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """100 for a document of mean length, from 25 on for shorter ones."""
        wide = 75 * self.documents * int(lengths.max(initial=0)) >= 1 << 63
        return (25 + 75 * lengths.astype(object if wide else np.int64) * self.documents // max(1, self.terms)).astype(np.int64)


def impact(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term adds to a score, before its weight: it grows ever more slowly with ``times``."""
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


class TermList:
    """The documents of a segment that hold a term, decompressed block by block."""

    def __init__(self, heads: bytes, postings: bytes, collection: Collection):
        self.last, most, least, self.ends = np.frombuffer(heads, np.int64).reshape(-1, 4).T
        self.data = np.frombuffer(postings, np.uint8)
        self.bounds = impact(most, collection.damping(least))
        self.bound = int(self.bounds.max())

    def read(self, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The documents and occurrences in some blocks, or in all."""
        if blocks is None:
            blocks, data = np.arange(self.last.size), self.data
        else:
            data = np.concatenate([self.data[self.ends[b - 1] if b else 0:self.ends[b]] for b in blocks.tolist()])
        step, times = unpack_numbers(data).reshape(-1, 2).T
        # All blocks are full but the last of the list, so a block begins every so many rows.
        reached = np.cumsum(step)
        starts = np.arange(0, step.size, BLOCK_DOCUMENTS)
        before = np.repeat(reached[starts] - step[starts], np.diff(np.append(starts, step.size)))
        return reached - before, times


def best_documents(lists: list[tuple[int, TermList]], damping: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that hold all those with one of the ``k`` highest scores above 0, ties included.

    ``lists`` has each term's factor (its weight times its occurrences in the query).
    """
    lists = sorted(lists, key=lambda x: -x[0] * x[1].bound)
    rest = np.append(np.cumsum([f * x.bound for f, x in lists][::-1])[::-1], 0).tolist()
    score, least, i = np.zeros(damping.size, np.int64), 1, 0

    def raised(docs: np.ndarray) -> int:
        return max(least, int(np.partition(score[docs], -k)[-k])) if docs.size >= k else least

    while i < len(lists) and rest[i] >= least:
        factor, own = lists[i]
        docs, times = own.read()
        score[docs] += factor * impact(times, damping[docs])
        least = raised(docs)
        i += 1
    found = np.flatnonzero(score + rest[i] >= least)
    for (factor, own), others in zip(lists[i:], rest[i + 1:]):
        block = np.searchsorted(own.last, found)
        bound = np.append(own.bounds, 0)[block]
        kept = score[found] + factor * bound + others >= least
        found, block = found[kept], block[kept]
        wanted = np.unique(block[block < own.last.size])
        if wanted.size:
            docs, times = own.read(wanted)
            at = np.minimum(np.searchsorted(docs, found), docs.size - 1)
            hit = docs[at] == found
            score[found[hit]] += factor * impact(times[at[hit]], damping[found[hit]])
        least = raised(found)
    found = found[score[found] >= least]
    return found, score[found]


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple[int | None, Counter[bytes]]]]:
    merged = queries.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text"))
    block, filled = [], 0
    for item_id, text in merged.toLocalIterator():
        terms = Counter(split_words(text))
        block.append((item_id, terms))
        filled += len(terms)
        if filled >= QUERY_TERMS:
            yield block
            block, filled = [], 0
    yield block


def _search(index: DataFrame, queries: list[tuple[int | None, Counter[bytes]]], collection: Collection,
            k: int) -> DataFrame:
    spark = index.sparkSession
    terms = sorted({t for _, own in queries for t in own})
    # A block has about QUERY_TERMS terms at most, so they can be broadcast.
    wanted = F.broadcast(spark.createDataFrame(pa.table({"term": pa.array(terms, pa.binary())})))
    held = index.join(wanted, "term", "left_semi")
    weights = {bytes(t): collection.weight(n) for t, n in
               held.groupBy("term").agg(F.sum("documents")).toLocalIterator()}
    sent = spark.sparkContext.broadcast((queries, weights))
    needed = held.select(*index.columns).unionAll(index.where("term is null"))

    def search(rows: pa.Table) -> pa.Table:
        queries, weights = sent.value
        lists, ids, damping = {}, [], np.empty(0, np.int64)
        for term, heads, postings, doc_ids, lengths in zip(
                *[rows[c].to_pylist() for c in ("term", "heads", "postings")], rows["doc_ids"], rows["lengths"]):
            if term is None:
                ids = doc_ids.values
                damping = collection.damping(lengths.values.to_numpy())
            else:
                lists[term] = TermList(heads, postings, collection)
        places, found, scores = [], [], []
        order = ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        for i, (_, terms) in enumerate(queries):
            docs, score = best_documents([(n * weights[t], lists[t]) for t, n in terms.items()
                                          if t in lists and weights[t]], damping, k)
            best = np.lexsort((order[docs], -score))[:k]
            places.append(np.full(best.size, i))
            found.append(docs[best])
            scores.append(score[best])
        items = pa.array([item_id for item_id, _ in queries], pa.int64())
        join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
        return pa.table({"item_id": items.take(pa.array(join(places), pa.int64())),
                         "doc_id": ids.take(pa.array(join(found), pa.int64())),
                         "score": pa.array(join(scores), pa.int64())})

    best = settle(needed.groupBy("segment").applyInArrow(search, "item_id long, doc_id long, score long"), "ranked")
    sent.destroy()
    return best


def rank_documents(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best indexed documents for each of ``queries(item_id, text)``.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; fewer rows if
    fewer documents share a term with the query.  Rare terms count more, repeated
    ones ever less, and long documents need more of them.  Equal scores rank by
    ``doc_id``, documents without an id last.  Queries that share an id are one, with
    all their different texts; null and empty texts find nothing.  Repeated
    documents are ranked one by one.  The queries are read in blocks of bounded
    size, so there may be any number.
    """
    size = index.where("term is null").agg(F.sum("documents"), F.sum("terms")).first()
    collection = Collection(size[0] or 0, size[1] or 0)
    parts = [_search(index, block, collection, k) for block in _query_blocks(queries)]
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.unionAll, parts).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
