import random

from demandlens.operators.components import connected_components
from demandlens.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_fingerprints

DOCS = "doc_id long, text string, _id string"


def grouped(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, n) for n in range(101, 160)]
    links = chain + star + [(7, 7), (101, 100), (101, 100), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == grouped(chain + star, {n for pair in chain + star for n in pair})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_fingerprints_connect_the_same_groups_as_all_pairs(spark):
    rng = random.Random(5)
    marks = {0, 2 ** 63 - 1, -1, -(2 ** 63)}
    while len(marks) < 260:
        mark = rng.choice(sorted(marks)) if rng.random() < 0.6 else rng.getrandbits(64) - 2 ** 63
        for _ in range(rng.randint(0, 6)):
            mark = (mark + 2 ** 63 ^ 1 << rng.randrange(64)) - 2 ** 63
        marks.add(mark)
    marks = sorted(marks)
    near = [(a, b) for i, a in enumerate(marks) for b in marks[i + 1:]
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4]
    frame = spark.createDataFrame([(m,) for m in marks], "fingerprint long")
    found = [tuple(r) for r in near_fingerprints(frame).collect()]
    assert all(((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4 for a, b in found)
    assert grouped(found, marks) == grouped(near, marks)


def test_fingerprint_ignores_case_and_spacing_only():
    assert fingerprint("One two\tthree FOUR five", 4) == fingerprint(" one  two three four\nfive ", 4)
    assert fingerprint("one two three four five", 4) != fingerprint("one two three five four", 4)
    assert fingerprint(None, 4) == fingerprint(" \n", 4) == 0


def test_one_row_of_every_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, "a"), (3, text.upper(), "b"), (3, text, "c"), (9, text + " more", "d"), (None, text, "e"),
            (7, "something else entirely", "f"), (8, None, "g"), (6, "", "h"), (None, "nobody knows me", "i"),
            (None, "nobody knows me", "i"), (4, "first of two texts", "j"), (4, "second one with this id", "k")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert {(5, 3), (3, 3), (9, 3), (None, 3), (7, 7), (8, 6), (6, 6), (None, None), (4, 4)} == found
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted((r.doc_id or 0, r._id) for r in kept.collect())
    assert [i for i, _ in ids] == [0, 3, 4, 4, 6, 7]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
