"""Words that differ by one letter, grouped under their usual spelling.

A word is a point: how often it holds each letter.  One edit moves the point by
at most two steps, so near words lie close to each other.  K-d trees over the
points, one for each word length, find them: a search goes only into boxes that
are near enough, and the order of the letters is checked for what it finds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.sources.scratch import settle

#: Words that one task searches, about.
CELL_WORDS = 40_000
#: Words of a length from which the upper part of its tree is made.
SAMPLE_WORDS = 20_000
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 500_000
_LEAF_WORDS = 32
#: Pairs of words that a search holds at a time, about.
_PAIRS = 1 << 20

_RUN = re.compile("[A-Za-zÀ-ÿ]+")


def letter_runs(text: str | None) -> list[str]:
    """The words of a text, in lower case (ASCII letters only are folded)."""
    return _RUN.findall(text.encode().lower().decode()) if text else []


def count_words(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)``: how often the words of ``docs(text)`` occur, rare and short ones left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            kept = [w for w in seen if len(w) >= min_letters]
            return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()),
                                               pa.array((seen[w] for w in kept), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                seen.update(letter_runs(text.as_py()))
                if len(seen) >= COUNTED_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    parts = docs.select("text").mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_codes(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often words hold each of 32 classes of letters, up to two times, as 64 bits.

    Bit ``c`` says that class ``c`` occurs, bit ``32 + c`` that it occurs again, so
    the steps between two words are the bits in which they differ.
    """
    bits = np.uint64(1) << (codes & 31).astype(np.uint64)
    once, twice = np.zeros(len(codes), np.uint64), np.zeros(len(codes), np.uint64)
    for column in bits.T:
        twice |= once & column
        once |= column
    return once | twice << np.uint64(32)


class LetterTree:
    """A k-d tree over letter counts.  Inner nodes ask whether a letter occurs (again)."""

    def __init__(self, counts: np.ndarray, leaf_size: int = _LEAF_WORDS):
        self.leaves: list[np.ndarray] = []
        self.root = self._grow(counts, np.arange(counts.size), leaf_size)

    def _grow(self, counts: np.ndarray, rows: np.ndarray, leaf_size: int) -> int | tuple:
        if rows.size > leaf_size:
            own = counts[rows]
            ones = np.unpackbits(own.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            bit = int(np.abs(2 * ones - rows.size).argmin())
            if 0 < ones[bit] < rows.size:
                side = (own >> np.uint64(bit) & np.uint64(1)).astype(bool)
                return bit, self._grow(counts, rows[~side], leaf_size), self._grow(counts, rows[side], leaf_size)
        self.leaves.append(rows)
        return len(self.leaves) - 1

    def near(self, counts: np.ndarray, steps: int) -> Iterator[tuple[int, np.ndarray]]:
        """Every leaf with the rows of ``counts`` that lie at most ``steps`` from its box."""
        stack = [(self.root, np.arange(counts.size), np.zeros(counts.size, np.int8))]
        while stack:
            node, rows, taken = stack.pop()
            if not rows.size:
                continue
            if isinstance(node, int):
                yield node, rows
                continue
            side = (counts[rows] >> np.uint64(node[0]) & np.uint64(1)).astype(np.int8)
            for value, child in enumerate(node[1:]):
                far = taken + (side != value)
                inside = far <= steps
                stack.append((child, rows[inside], far[inside]))


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether words differ by one replaced letter or, if their lengths differ, one inserted."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    ahead = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= short.shape[1]


def _pairs(index: np.ndarray, queries: np.ndarray, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``queries`` and of ``index`` whose letter counts lie at most ``steps`` apart."""
    tree, found, size = LetterTree(index), [], 0
    for leaf, rows in tree.near(queries, steps):
        held = tree.leaves[leaf]
        block = max(1, _PAIRS // held.size)
        for i in range(0, rows.size, block):
            own = rows[i:i + block]
            q, x = np.nonzero(np.bitwise_count(queries[own][:, None] ^ index[held][None, :]) <= steps)
            found.append((own[q], held[x]))
            size += q.size
            if size > _PAIRS // 8:
                yield tuple(np.concatenate(side) for side in zip(*found))
                found, size = [], 0
    if found:
        yield tuple(np.concatenate(side) for side in zip(*found))


_CELL = "length int, leaf int, home boolean, word string, n long"


def _cells(words: DataFrame) -> DataFrame:
    """``words`` dealt out to the boxes in which they live or may have near words.

    The boxes are the leaves of small trees that are made here, on the driver, from
    a bounded sample of each length.
    """
    length = F.length("word")
    sizes = {r[0]: r[1] for r in words.groupBy(length.alias("length")).count().where(
        F.col("count") > CELL_WORDS).collect()}
    share = {n: min(1.0, SAMPLE_WORDS / size) for n, size in sizes.items()}
    trees = {}
    if sizes:
        picked = words.where(F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), length)
                             > F.pmod(F.xxhash64("word"), F.lit(1 << 20)) / (1 << 20)).select("word").toPandas()["word"]
        for n, own in picked.groupby(picked.str.len()):
            trees[n] = LetterTree(letter_counts(letter_codes(own.tolist(), n)), max(1, int(CELL_WORDS * share[n])))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, own in batch.groupby(batch["word"].str.len()):
                counts = letter_counts(letter_codes(own["word"].tolist(), n))
                for other, steps in ((n - 1, 1), (n, 2), (n + 1, 1)):
                    if other not in trees:
                        yield own.assign(length=other, leaf=0, home=other == n)[["length", "leaf", "home", "word", "n"]]
                        continue
                    at_home = np.full(counts.size, -1)
                    if other == n:
                        for leaf, rows in trees[n].near(counts, 0):
                            at_home[rows] = leaf
                    for leaf, rows in trees[other].near(counts, steps):
                        yield own.iloc[rows].assign(length=other, leaf=leaf, home=at_home[rows] == leaf)[
                            ["length", "leaf", "home", "word", "n"]]

    return words.select("word", "n").mapInPandas(deal, _CELL)


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words(word, n)`` how many others are one edit away, and the most frequent.

    Returns ``word``, ``n``, ``n_near``, ``near`` and ``near_n`` (null without near
    words; of equally frequent ones the first in code-point order).  Words are
    expected once each and not to be null or empty.
    """

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        # By rank, so that the best of several near words is the lowest row.
        rows = rows.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)
        home = rows[rows["home"]]
        count, best = np.zeros(len(rows), np.int64), np.full(len(rows), len(home))
        if len(home):
            length = int(home["length"].iloc[0])
            codes = letter_codes(home["word"].tolist(), length)
            index = letter_counts(codes)
            for n, own in rows.groupby(rows["word"].str.len()):
                own_codes = letter_codes(own["word"].tolist(), n)
                for q, x in _pairs(index, letter_counts(own_codes), 2 if n == length else 1):
                    short, long = (own_codes[q], codes[x]) if n <= length else (codes[x], own_codes[q])
                    near = one_edit(short, long)
                    at = own.index.to_numpy()[q[near]]
                    count += np.bincount(at, minlength=len(rows))
                    np.minimum.at(best, at, x[near])
        some = count > 0
        found = home.iloc[best[some]]
        return pd.DataFrame({"word": rows["word"][some].to_numpy(), "n_near": count[some],
                             "near": found["word"].to_numpy(), "near_n": found["n"].to_numpy()})

    found = _cells(words).groupBy("length", "leaf").applyInPandas(
        search, "word string, n_near long, near string, near_n long")
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("near"),
                        F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near")))
    return (none.unionAll(found.select("word", F.lit(None).cast("long"), "n_near", "near", "near_n"))
            .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n")))


def group_spellings(words: DataFrame, times: int = 2) -> DataFrame:
    """The usual spelling of each of ``words(word, n)``.

    ``form`` is a word's most frequent near word if that is at least ``times`` times
    as frequent, with its count ``form_n``; else both are null.  ``root`` is the word
    reached by going from form to form, or the word itself.  Every word comes back
    once, with ``n`` and the number ``n_near`` of near words.
    """
    usual = F.col("near_n") >= times * F.col("n")
    words = settle(near_words(settle(words, "words")).select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", "n_near",
        F.when(usual, F.col("near_n")).alias("form_n")), "forms")
    # Each round doubles the number of steps that a link stands for.
    links = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = settle(links.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "links")
        if links.where("moved").isEmpty():
            break
        links = links.drop("moved")
    return words.join(links.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
