import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from demandlens.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(FOLD))


def expected(docs, queries, k=10):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text, *_ in docs]
    size = [c.total() for _, c in counted]
    n_docs, total = sum(s > 0 for s in size), sum(size)
    holding = Counter(t for _, c in counted for t in c)
    out = set()
    for item_id in {q[0] for q in queries}:
        own = terms(" ".join({t or "" for i, t in queries if i == item_id}))
        scores = []
        for (doc_id, c), n in zip(counted, size):
            m = 25 + 75 * n * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if c[t])
            if score:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        out |= {(item_id, rank, doc_id, -s) for rank, (s, _, _, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.mark.parametrize("segment_terms", [4_000_000, 900])
def test_ranks_equal_those_of_all_scores(spark, monkeypatch, segment_terms):
    monkeypatch.setattr(ranking, "SEGMENT_TERMS", segment_terms)
    monkeypatch.setattr(ranking, "QUERY_TERMS", 60)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)] + ["Été", "THE", "the", "a-b"]
    weights = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(rng.choices(words, weights, k=n))
    big = 2 ** 60
    docs = [(big + i, text(rng.choice([1, 5, 30, 200])), None) for i in range(400)]
    docs += [(None, text(30), "x"), (None, None, "x"), (3, "", "x"), (4, "!?", "x"), (5, "w0 " * 3000, None)]
    docs += [(big - i, "w7 w9 w150", None) for i in range(30)] + [docs[0], docs[0]]
    queries = [(i, text(12)) for i in range(25)] + [
        (90, None), (91, ""), (92, "unheard of"), (93, "w7 w7 w150"), (93, "w7 w7 w150"), (None, "w9"), (94, "the The")]
    index = ranking.build_index(spark.createDataFrame(docs, "doc_id long, text string, term string").repartition(3))
    got = ranking.rank_documents(index, spark.createDataFrame(queries, "item_id long, text string")).collect()
    want = expected(docs, queries)
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_numbers_come_back():
    values = np.array([0, 1, 127, 128, 300, 16_383, 16_384, 2 ** 21, 2 ** 31 - 1, 5])
    packed, ends = ranking.pack_numbers(values)
    assert ranking.unpack_numbers(packed).tolist() == values.tolist() and ends[-1] == packed.size


def test_poor_blocks_stay_compressed(spark):
    rng = random.Random(1)
    docs = [(i, ("rare " * 5 if i % 50 == 0 else "") + "common " * rng.randint(1, 3) + "word " * 20) for i in range(3000)]
    index = ranking.build_index(spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)).collect()
    collection = ranking.Collection(3000, sum(len(terms(t)) for _, t in docs))
    read = []

    class Watched(ranking.TermList):
        def read(self, blocks=None):
            read.append(self.last.size if blocks is None else len(blocks))
            return super().read(blocks)

    rows = {bytes(r.term): r for r in index if r.term is not None}
    damping = collection.damping(np.array(next(r.lengths for r in index if r.term is None)))
    lists = [(collection.weight(rows[t].documents), Watched(rows[t].heads, rows[t].postings, collection))
             for t in (b"rare", b"common")]
    found, _ = ranking.best_documents(lists, damping, 10)
    assert len(found) >= 10 and sum(read) < sum(x.last.size for _, x in lists)


def test_nothing_to_rank(spark):
    none = ranking.build_index(spark.createDataFrame([], "doc_id long, text string"))
    queries = spark.createDataFrame([(1, "a word")], "item_id long, text string")
    assert ranking.rank_documents(none, queries).collect() == []
    some = ranking.build_index(spark.createDataFrame([(1, "a word")], "doc_id long, text string"))
    assert ranking.rank_documents(some, queries.limit(0)).collect() == []
