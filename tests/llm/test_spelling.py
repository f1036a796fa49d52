import random
from collections import Counter

import numpy as np
import pytest

from demandlens.llm import spelling


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in letters)


def expected(counts):
    letters = {c for w in counts for c in w}
    near = {w: {x for x in edits(w, letters) if x in counts and x != w} for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) if x else None for w, x in near.items()}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


@pytest.mark.parametrize("cell_words", [40_000, 60])
def test_groups_equal_those_of_all_edits(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    rng = random.Random(8)
    words = {"".join(rng.choices("abcdeé÷", k=rng.randint(5, 7))) for _ in range(500)}
    for w in sorted(words)[:200]:
        words.add(w[:3] + w[4:] if rng.random() < 0.5 else w[:2] + "z" + w[2:])
    words |= {"a" * n for n in range(60, 66)} | {"x", "y", "xy", "日本語日本語", "日本語日本", "stressed", "desserts"}
    counts = {w: rng.choice([3, 3, 4, 7, 20, 50]) for w in words} | {"abcde": 2 ** 60}
    got = spelling.group_spellings(spark.createDataFrame(sorted(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts) and {tuple(r) for r in got} == expected(counts)


def test_chains_lead_to_their_end(spark):
    chain = ["aaaaa", "aaaab", "aaabb", "aabbb", "abbbb", "bbbbb", "bbbbc", "bbbcc", "bbccc"]
    words = spark.createDataFrame([(w, 3 ** i) for i, w in enumerate(chain)], "word string, n long")
    assert {r.root for r in spelling.group_spellings(words).collect()} == {chain[-1]}


def test_words_are_counted_whole(spark):
    docs = [(1, "Straße straße STRAßE, Ärger ärger; l'été"), (2, None), (3, ""), (4, "x" * 50_000 + " straße"), (4, "no")]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    assert Counter(dict(spelling.count_words(rows, 4, 1).collect())) == {
        "straße": 4, "Ärger": 1, "ärger": 1, "x" * 50_000: 1}
    assert dict(spelling.count_words(rows, 4, 3).collect()) == {"straße": 4}


def test_no_words(spark):
    words = spelling.count_words(spark.createDataFrame([], "text string"))
    assert spelling.group_spellings(words).collect() == []


def test_a_search_holds_a_bounded_number_of_pairs():
    same = np.zeros(3_000, np.uint64)
    sizes = [q.size for q, _ in spelling._pairs(same, same, 0)]
    assert sum(sizes) == 9_000_000 and max(sizes) <= 1_500_000
