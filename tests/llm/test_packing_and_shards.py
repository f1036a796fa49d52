import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from demandlens.llm.packing import best_fit, pack
from demandlens.llm.shards import _draw, communication_matrix, shuffle_into_shards


def test_every_piece_gets_the_tightest_compatible_bin():
    rng = random.Random(1)
    for _ in range(200):
        count, capacity = rng.randint(1, 40), rng.choice([7, 16, 50])
        sizes = [rng.randint(0, capacity) for _ in range(count)]
        groups = [tuple({("a", rng.randint(0, 5)), ("b", rng.randint(0, 9))}) if rng.random() < 0.8 else ()
                  for _ in sizes]
        placed = best_fit(sizes, groups, capacity)
        got = [number for number, _ in placed]
        room, held = [], defaultdict(set)
        for i in sorted(range(count), key=lambda i: (-sizes[i], i)):
            fits = [r for b, r in enumerate(room) if r >= sizes[i] and not held[b] & set(groups[i])]
            if fits:
                assert room[got[i]] == min(fits) and not held[got[i]] & set(groups[i])
            else:
                assert got[i] == len(room)
                room.append(capacity)
            assert placed[i][1] == capacity - room[got[i]]
            room[got[i]] -= sizes[i]
            held[got[i]] |= set(groups[i])


def test_pieces_cover_documents_and_respect_limits(spark, monkeypatch):
    monkeypatch.setattr("demandlens.llm.packing.BLOCK_ROWS", 50)
    rows = [(i % 90, "x" * (i * 7 % 230), None if i % 11 == 0 else f"s{i % 3 * (i % 2)}", i % 40, "b")
            for i in range(200)] + [(None, None, None, None, "b"), (500, "", "s0", 3, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, cluster long, bin string")
    got = pack(docs, "cluster", capacity=100, per_source=2).collect()
    assert sum(r.length for r in got) == sum(len(r[1] or "") for r in rows)
    assert {r.doc_id for r in got} == {r[0] for r in rows}
    used = Counter()
    for r in got:
        used[r.bin] += r.length
    assert max(used.values()) <= 100
    by_size = pack(docs.withColumn("size", F.length("text")), "cluster", F.col("size"), capacity=100, per_source=2)
    assert "text" not in by_size.columns and by_size.count() == len(got)
    assert pack(docs.limit(0), "cluster").count() == 0


def test_sequences_can_be_put_together_from_the_pieces(spark):
    big = 2 ** 60
    texts = {big + i: f"<{i}>" + "é" * (i * 13 % 150) for i in range(60)} | {None: "no id", 1: "", 2: None}
    docs = spark.createDataFrame([(i, t, "s") for i, t in texts.items()], "doc_id long, text string, source string")
    pieces = pack(docs, F.xxhash64("text"), capacity=40, per_source=40).collect()
    rebuilt, sequences = defaultdict(dict), defaultdict(str)
    for r in sorted(pieces, key=lambda r: (r.bin, r.place, r.length)):
        assert len(sequences[r.bin]) == r.place and len(r.text) == r.length
        sequences[r.bin] += r.text
        rebuilt[r.doc_id][r.start] = r.text
    assert {i: "".join(own[s] for s in sorted(own)) for i, own in rebuilt.items()} == {
        i: t or "" for i, t in texts.items()}
    assert max(map(len, sequences.values())) <= 40


def test_large_draws_follow_the_exact_law():
    random = np.random.default_rng(4)
    draws = np.array([_draw(random, 2_000_000_000, 6_000_000_000, 4_000) for _ in range(3000)])
    assert abs(draws.mean() - 1000) < 2.5 and abs(draws.std() - (4000 * 0.25 * 0.75) ** 0.5) < 1.5
    assert _draw(random, 2_000_000_000, 5, 2_000_000_005) == 2_000_000_000


def test_matrix_adds_up_to_both_sizes():
    for parts, shards in (([5, 0, 7, 1], [4, 4, 5]), ([3_000_000_000, 1_000_000_001], [2_000_000_001, 2_000_000_000])):
        sent = communication_matrix(parts, shards, seed=3)
        assert sent.sum(axis=1).tolist() == parts and sent.sum(axis=0).tolist() == shards and (sent >= 0).all()


def test_shards_are_exact_and_uniform(spark, monkeypatch):
    monkeypatch.setattr("demandlens.llm.shards.BLOCK_ROWS", 40)
    rows = [(i // 400, None if i % 5 == 0 else "same", i) for i in range(1203)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot long").withColumnRenamed("slot", "n")
    got = shuffle_into_shards(docs.repartition(5), shards=4).collect()
    places = defaultdict(list)
    for r in got:
        places[r.shard].append(r.slot)
    assert sorted(map(len, places.values())) == [300, 301, 301, 301]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert sorted(r.n for r in got) == list(range(1203))
    place = np.array([r.shard * 301 + r.slot for r in sorted(got, key=lambda r: r.n)])
    assert abs(np.corrcoef(place, np.arange(1203))[0, 1]) < 0.15
    assert shuffle_into_shards(docs.limit(0)).count() == 0
