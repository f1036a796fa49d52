"""Documents packed into training sequences of a fixed length.

Best fit: the longest document goes first, each into the sequence with the least
room that still takes it.  Sequences carry a bitmap of the sources and duplicate
clusters they hold, and a document goes on to the next roomier sequence until it
finds one without a conflict.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.sources.scratch import settle

#: Pieces that one task packs at a time, about.
BLOCK_ROWS = 20_000


class OpenBins:
    """Bins by the room left in them, in a tree that finds the tightest compatible one.

    Every node knows the bits that all bins below it have in common; if one of
    them conflicts, nothing below can take the piece and the node is skipped.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.common: list[int] = [-1] * (2 * self.leaves)  # all bits: nothing below
        self.bins: dict[int, list[tuple[int, int]]] = {}

    def _update(self, room: int) -> None:
        bits = -1
        for own, _ in self.bins.get(room, ()):
            bits &= own
        node = room + self.leaves
        while node and self.common[node] != bits:
            self.common[node] = bits
            node >>= 1
            bits = self.common[2 * node] & self.common[2 * node + 1] if node else bits

    def add(self, room: int, bits: int, number: int) -> None:
        self.bins.setdefault(room, []).append((bits, number))
        self._update(room)

    def take(self, size: int, bits: int) -> tuple[int, int, int] | None:
        """Remove and return (room, bits, number) of the tightest bin without a conflict."""
        found = self._search(1, 0, self.leaves, size, bits)
        if found is not None:
            self._update(found[0])
        return found

    def _search(self, node: int, low: int, width: int, size: int, bits: int) -> tuple[int, int, int] | None:
        common = self.common[node]
        if low + width <= size or common == -1 or common & bits:
            return None
        if width == 1:
            own = self.bins[low]
            for i, (held, number) in enumerate(own):
                if not held & bits:
                    own[i] = own[-1]
                    own.pop()
                    return low, held, number
            return None
        half = width // 2
        return (self._search(2 * node, low, half, size, bits)
                or self._search(2 * node + 1, low + half, half, size, bits))


def best_fit(sizes: list[int], groups: list[tuple], capacity: int) -> list[tuple[int, int]]:
    """The bin of every piece and where it begins there; pieces with a common group get different bins.

    ``groups`` lists each piece's groups, without nulls.
    """
    times = Counter(g for own in groups for g in own)
    bit = {g: 1 << i for i, g in enumerate(g for g, n in times.items() if n > 1)}
    out, bins, opened = [(0, 0)] * len(sizes), OpenBins(capacity), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        bits = sum(bit.get(g, 0) for g in groups[i])
        room, held, number = bins.take(sizes[i], bits) or (capacity, 0, opened)
        opened += number == opened
        out[i] = number, capacity - room
        bins.add(room - sizes[i], held | bits, number)
    return out


def pack(docs: DataFrame, cluster: Column | str, length: Column | None = None, capacity: int = 16_384,
         per_source: int = 4) -> DataFrame:
    """The sequence of every piece of ``docs(doc_id, text, source)``.

    Returns ``doc_id``, ``start`` and ``length`` of the piece in the document, ``bin``
    (the sequence) and ``place`` (where the piece begins in it), and the piece's
    ``text``: a sequence is the texts of its pieces by place.  Empty pieces share
    their place with another one.  A document longer than ``capacity`` is cut: full
    pieces have a sequence of their own, the rest is packed.  A sequence holds at
    most one piece of a duplicate ``cluster`` and ``per_source`` pieces of a source;
    null ones conflict with nothing.  Lengths are those of ``text`` in characters,
    unless ``length`` is given; then no text is needed, and none returned.  Empty and
    null texts take no room but are placed too.  Rows are dealt out at random to tasks
    of bounded size, each of which packs its own sequences, so no source or group of
    copies gathers in one task, and repeated rows are packed as often as they occur.
    """
    size = F.coalesce(F.length("text") if length is None else length, F.lit(0)).cast("int")
    # Pieces find their text again by the document's id and a hash of its text.
    mark = F.xxhash64("text") if length is None else F.lit(0).cast("long")
    stored = settle(docs.select(
        "doc_id", mark.alias("mark"), size.alias("size"), F.col("source").alias("source"),
        (F.col(cluster) if isinstance(cluster, str) else cluster).alias("cluster"),
        F.monotonically_increasing_id().alias("at")), "items")
    blocks = max(1, -(-stored.count() // BLOCK_ROWS))
    dealt = stored.withColumn("block", F.pmod(F.xxhash64("at"), F.lit(blocks)))
    whole = dealt.where(F.col("size") >= capacity).select(
        "at", "doc_id", "mark", F.explode(F.expr(f"sequence(0, size div {capacity} - 1)")).alias("piece")).select(
        "doc_id", "mark", (F.col("piece") * capacity).alias("start"), F.lit(capacity).alias("length"),
        F.concat_ws("-", F.lit("full"), "at", "piece").alias("bin"), F.lit(0).alias("place"))
    rest = dealt.where((F.col("size") % capacity > 0) | (F.col("size") == 0)).select(
        "doc_id", "mark", "at", "block", (F.col("size") - F.col("size") % capacity).alias("start"),
        (F.col("size") % capacity).alias("length"),
        F.when(F.col("source").isNotNull(), F.xxhash64("source", F.pmod(F.xxhash64("at", F.lit(1)), F.lit(per_source))))
        .alias("source_key"),
        F.when(F.col("cluster").isNotNull(), F.xxhash64("cluster")).alias("cluster_key"))

    def fill(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        keys = [[(name, key) if key is not None else None for key in rows[f"{name}_key"].to_pylist()]
                for name in ("source", "cluster")]
        groups = [tuple(x for x in own if x) for own in zip(*keys)]
        placed = best_fit(rows["length"].to_pylist(), groups, capacity)
        block = rows["block"][0]
        return (rows.select(["doc_id", "mark", "start", "length"])
                .append_column("bin", pa.array([f"{block}-{n}" for n, _ in placed], pa.string()))
                .append_column("place", pa.array([place for _, place in placed], pa.int32())))

    pieces = whole.unionAll(rest.groupBy("block").applyInArrow(
        fill, "doc_id long, mark long, start int, length int, bin string, place int"))
    if length is not None:
        return pieces.drop("mark")
    # Without nulls both sides are dealt out alike, so each text moves once.
    keyed = lambda rows: rows.withColumn("id", F.coalesce("doc_id", F.lit(0))).withColumn("no_id", F.col("doc_id").isNull())
    texts = keyed(docs.select("doc_id", mark.alias("mark"), "text")).groupBy("id", "no_id", "mark").agg(
        F.first("text").alias("text"))
    piece = F.coalesce(F.substring("text", F.col("start") + 1, F.col("length")), F.lit(""))
    return keyed(pieces).join(texts, ["id", "no_id", "mark"]).select(
        "doc_id", "start", "length", "bin", "place", piece.alias("text"))
