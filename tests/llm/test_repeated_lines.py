import random
from collections import Counter, defaultdict

from demandlens.llm.repeated_lines import drop_repeated_lines, keep_bitmaps

DOCS = "doc_id long, text string, n_lines string, row string"
SPACE = " \t\n\x0b\x0c\r"
FOLD = {c: c + 32 for c in range(65, 91)}


def expected(docs):
    key = lambda line: line.strip(SPACE).translate(FOLD)
    order = lambda doc_id: (doc_id is None, doc_id or 0)
    first = {}
    for doc_id, text, *_ in docs:
        for line in (text or "").split("\n"):
            first[key(line)] = min(order(doc_id), first.get(key(line), order(doc_id)))
    out = Counter()
    for doc_id, text, _, row in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == order(doc_id)]
        dropped = len(lines) - len(kept)
        out[doc_id, "\n".join(kept) if dropped else text, row, len(lines), dropped] += 1
    return out


def test_lines_stay_in_their_first_document_only(spark):
    rng = random.Random(3)
    hot = "All rights reserved by nobody"
    pool = [hot, hot.upper() + " \t", "  short", "déjà vu été", "déjà vu ét", "", " ", "é" * 10, "e" * 9,
            *[f"a line with the number {i}" for i in range(40)]]
    big = 2 ** 60
    docs = [(rng.choice([None, big + i, big + i, i]), "\n".join(rng.choices(pool, k=rng.randint(0, 12))), "x", str(i))
            for i in range(300)]
    docs += [(5, None, None, None), (6, "", None, None), (7, hot + "\r\n" + hot, None, None), docs[0], docs[0]]
    docs += [(big + 500 + i, hot, None, None) for i in range(600)]
    got = drop_repeated_lines(spark.createDataFrame(docs, DOCS).repartition(7)).select(
        "doc_id", "text", "row", "n_lines", "n_dropped").collect()
    assert Counter(map(tuple, got)) == expected(docs)


def test_a_line_that_fills_whole_tasks(spark):
    docs = [(i, "the very same line\n" + "the very same line", None, None) for i in range(500, 3500)] + [
        (9, "the very same line", None, None)]
    maps = keep_bitmaps(spark.createDataFrame(docs, DOCS)).collect()
    assert {(r.doc_id, r.n_dropped) for r in maps} == {(i, 2) for i in range(500, 3500)}


def test_no_documents(spark):
    out = drop_repeated_lines(spark.createDataFrame([], DOCS))
    assert out.count() == 0 and out.columns == ["doc_id", "text", "row", "n_lines", "n_dropped"]
