"""A uniform shuffle of a table into shards of exact sizes.

First it is drawn how many rows each part of the table sends to each shard, from
the distribution that such counts have in a uniform shuffle (a multivariate
hypergeometric one), so the shard sizes come out exactly.  Every part then picks
the rows at random, the rows move, and each shard is put in random order again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandlens.sources.scratch import settle

#: Rows of one ordering task, about.
BLOCK_ROWS = 20_000
#: Row numbers count up from here times the number of the part.
_PART = 1 << 33


def _draw(random: np.random.Generator, good: int, bad: int, picked: int) -> int:
    """Good ones among ``picked`` of ``good + bad``, at random."""
    if not good or not picked:
        return 0
    if max(good, bad) < 1_000_000_000:
        return int(random.hypergeometric(good, bad, picked))
    # Numpy stops at a billion.  Beyond it, the chances of all likely counts follow from each
    # other; those 12 standard deviations off the most likely one are too small for a double.
    total = good + bad
    share = good / total
    spread = (picked * share * (1 - share) * (total - picked) / (total - 1)) ** 0.5
    middle = (good + 1) * (picked + 1) // (total + 2)
    low = max(0, picked - bad, middle - int(12 * spread) - 9)
    count = np.arange(low, min(good, picked, middle + int(12 * spread) + 9) + 1, dtype=np.float64)
    ratio = (good - count[:-1]) * (picked - count[:-1]) / (count[1:] * (bad - picked + count[1:]))
    chance = np.concatenate(([0.0], np.cumsum(np.log(ratio))))
    chance = np.cumsum(np.exp(chance - chance.max()))
    return low + int(np.searchsorted(chance, random.random() * chance[-1], "right"))


def communication_matrix(parts: list[int], shards: list[int], seed: int) -> np.ndarray:
    """How many rows each part sends to each shard; rows and columns add up to the sizes."""
    random = np.random.default_rng(seed)
    left = np.array(shards, np.int64)
    sent = np.zeros((len(parts), len(shards)), np.int64)
    for i, rows in enumerate(parts):
        rest = int(left.sum())
        for j in range(len(shards)):
            rest -= int(left[j])
            sent[i, j] = _draw(random, int(left[j]), rest, rows)
            rows -= int(sent[i, j])
        left -= sent[i]
    return sent


@lru_cache(4)
def _dealt(seed: int, part: int, sent: tuple[int, ...]) -> np.ndarray:
    """The shard of each row of a part, in random order."""
    return np.random.default_rng((seed, part)).permutation(np.repeat(np.arange(len(sent), dtype=np.int32), sent))


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 17) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot``, its place there.

    Every assignment with shard sizes at most one apart is as likely as any other;
    slots count from 0 without gaps.  Rows are told apart by where they are
    stored, not by their values, so copies and nulls are spread like other rows.
    Columns named ``shard`` or ``slot`` are replaced.  The rows are first written
    to the shared folder, so that a repeated task deals out the same ones.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = settle(docs.select(F.struct(*names).alias("row"), F.monotonically_increasing_id().alias("at")), "rows")
    sizes = dict(rows.groupBy(F.expr("shiftright(at, 33)")).count().collect())
    parts, total = sorted(sizes), sum(sizes.values())
    matrix = communication_matrix([sizes[p] for p in parts],
                                  [total // shards + (j < total % shards) for j in range(shards)], seed)
    sent = {p: tuple(row) for p, row in zip(parts, matrix.tolist())}

    @F.pandas_udf("int")
    def shard_of(at: pd.Series) -> pd.Series:
        part, place = np.divmod(at.to_numpy(), _PART)
        out = np.empty(len(at), np.int32)
        for p in np.unique(part).tolist():
            out[part == p] = _dealt(seed, p, sent[p])[place[part == p]]
        return pd.Series(out)

    blocks = max(1, -(-total // (shards * BLOCK_ROWS)))
    key = F.xxhash64(F.lit(seed), "at")
    placed = rows.select("at", "row", shard_of("at").alias("shard"), F.pmod(key, F.lit(blocks)).alias("block"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy("shard", "block").orderBy(key, "at")))
    return ranked.join(offsets, ["shard", "block"]).select(
        "row.*", "shard", (F.col("offset") + F.col("rank") - 1).alias("slot"))
