"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two fingerprints at most ``2r`` bits apart share at least one value within ``r``
bits of both.  So every fingerprint stands for all its variants within ``r``
flipped bits, and fingerprints that meet in a variant are linked.

Sending each of the 2,081 variants of a fingerprint (``r`` = 2) on its own would
move a thousand times the input.  Variants are instead routed by a few parity
bits, each taken over its own group of bit positions.  A flipped bit changes one
parity, so the variants of a fingerprint fall into few cells: the fingerprint
travels once to each of those cells, where exactly its variants belonging to the
cell are produced, sorted and matched.  Parities spread evenly even when single
bits do not.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.operators.components import connected_components
from demandlens.sources.scratch import settle

BITS = 64
HASH_SEED = 42
#: Variants that one cell should hold at most, on average; bounds a task's memory.
CELL_VARIANTS = 3_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in
                          zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())),
                         np.uint64, len(words) - size + 1)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, hashes.size, 1 << 16):
        block = hashes[i:i + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > hashes.size, bitorder="little").view(np.int64)[0])


def _simhash(shingle_words: int):
    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in text], dtype="int64")

    return simhash


def fingerprints(docs: DataFrame, shingle_words: int = 4, *others: str) -> DataFrame:
    """``doc_id``, ``fingerprint`` and the ``others`` for every row of ``docs(doc_id, text)``."""

    return docs.select("doc_id", _simhash(shingle_words)("text").alias("fingerprint"), *others)


def _parity_masks(parities: int) -> list[int]:
    """Bit positions dealt out to the parities in turn."""
    return [sum(1 << b for b in range(j, BITS, parities)) for j in range(parities)]


def _flips(radius: int, parities: int) -> dict[int, np.ndarray]:
    """All masks of at most ``radius`` bits, by the parities that they change."""
    by_cell: dict[int, list[int]] = {}
    for size in range(radius + 1):
        for bits in combinations(range(BITS), size):
            change = 0
            for b in bits:
                change ^= 1 << (b % parities)
            by_cell.setdefault(change, []).append(sum(1 << b for b in bits))
    return {k: np.array(v, np.uint64) for k, v in by_cell.items()}


def near_fingerprints(distinct: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``(a, b)`` that join the fingerprints at most ``max_distance`` bits apart.

    Fingerprints that meet in one variant are all within the distance of each
    other, so each is linked to the smallest of them; chains of such links
    connect the same groups as all pairs would.  ``max_distance`` is even.
    """
    if max_distance % 2 or not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be an even number from 0 to 8")
    radius = max_distance // 2
    variants = sum(comb(BITS, k) for k in range(radius + 1))
    parities = 1
    rows = distinct.count()
    while parities < 24 and rows * variants > CELL_VARIANTS << parities:
        parities += 1
    flips = _flips(radius, parities)
    home = sum((F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(np.uint64(m).astype(np.int64).item()))) % 2)
               * (1 << j) for j, m in enumerate(_parity_masks(parities)))
    routed = distinct.select("fingerprint", home.cast("int").alias("home")).select(
        "fingerprint", F.explode(F.array(*[F.lit(int(k)) for k in flips])).alias("change"), "home").select(
        "fingerprint", "change", F.col("home").bitwiseXOR(F.col("change")).alias("cell"))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        change = rows["change"].to_numpy()
        values, owners = [], []
        for k in np.unique(change):
            at = own[change == k]
            values.append((at[:, None] ^ flips[k][None, :]).ravel())
            owners.append(np.repeat(at, flips[k].size))
        value, owner = np.concatenate(values), np.concatenate(owners)
        order = np.argsort(value)
        value = value[order]
        same = value[1:] == value[:-1]
        shared = np.concatenate((same, [False])) | np.concatenate(([False], same))
        value, owner = value[shared], owner[order[shared]]
        if not value.size:
            return pd.DataFrame({"a": np.empty(0, np.int64), "b": np.empty(0, np.int64)})
        first = np.flatnonzero(np.concatenate(([True], value[1:] != value[:-1])))
        hub = np.repeat(np.minimum.reduceat(owner, first), np.diff(np.append(first, value.size)))
        near = (hub != owner) & (np.bitwise_count(hub ^ owner) <= max_distance)
        pairs = np.unique(np.stack((hub[near], owner[near]), axis=1), axis=0).view(np.int64)
        return pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return routed.groupBy("cell").applyInPandas(meet, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4,
                    others: Sequence[str] = ()) -> DataFrame:
    """``(doc_id, fingerprint, component_id, root)`` for every row of ``docs(doc_id, text)``.

    Documents whose fingerprints differ in at most ``max_distance`` bits are
    linked; ``component_id`` is the smallest id that a document reaches over
    links, itself included, and ``root`` the fingerprint that names the group.
    Texts without words (null, empty, blank) have fingerprint 0 and are linked
    like any others.  Rows without an id take part; their component is null only
    if nobody in it has an id.  Repeated rows come back as often as they went in,
    and columns other than the two are ignored.  Equal fingerprints count once
    while searching, so a huge group of copies costs no more than one document.
    """
    marked = settle(fingerprints(docs, shingle_words, *others), "fingerprints")
    distinct = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct")
    roots = (connected_components(near_fingerprints(distinct, max_distance))
             .withColumnRenamed("node", "fingerprint"))
    members = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    reached = members.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return (marked.join(members.join(reached, "root"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id", "root", *others))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: that with the smallest id.

    A group without any id keeps one of its rows, and so does a group in which
    several rows carry the smallest id.  All columns are kept as they are.
    """
    groups = settle(near_duplicates(docs, shingle_words, max_distance), "groups")
    by_id = groups.groupBy("doc_id").agg(
        F.count("*").alias("rows"),
        F.bool_or(F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("first"))
    unclear = F.col("doc_id").isNull() | (F.col("rows") > 1)
    plain = docs.join(by_id.where("first").where(~unclear).select("doc_id"), "doc_id", "left_semi")
    # Rows without an id, or with a repeated one, are told apart by their text.
    # They are written first, so that only they are fingerprinted again.
    ids = by_id.where("first").where(unclear).select(F.col("doc_id").alias("_id"))
    rest = settle(docs.join(ids, docs["doc_id"].eqNullSafe(ids["_id"]), "left_semi"), "unclear")
    firsts = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_mark"), "root").distinct()
    told = (rest.select(F.struct("*").alias("row"), _simhash(shingle_words)("text").alias("mark"))
            .join(firsts, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("mark") == F.col("_mark")))
            .groupBy("root").agg(F.first("row").alias("row")).select("row.*"))
    return plain.select(*docs.columns).unionAll(told)
