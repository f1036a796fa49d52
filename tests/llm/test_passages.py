import numpy as np

from demandlens.llm.decontamination import build_index, drop_contaminated, find_passages, places, split_words

ITEM = "the quick brown fox jumps over the lazy dog near the old stone bridge"


def test_words_fold_ascii_letters_only():
    assert split_words("Éa B-c2\x7fD") == ["Éa".encode(), b"b", b"c2", b"d"]
    assert split_words(None) == split_words("..") == []


def test_phrases_and_near_phrases():
    lists = [np.array([3, 10, 20]), np.array([4, 12]), np.array([5, 13, 22])]
    found, rarest = places(lists)
    assert (found - rarest).tolist() == [3]
    found, rarest = places(lists, slop=1)
    assert (found - rarest).tolist() == [3, 11]


def test_spans_hits_and_items(spark, monkeypatch):
    monkeypatch.setattr("demandlens.llm.decontamination.SEGMENT_WORDS", 60)
    monkeypatch.setattr("demandlens.llm.decontamination.BLOCK_WORDS", 30)
    words = ITEM.split()
    docs = spark.createDataFrame([
        (1, "x " + ITEM.upper() + " y", 0), (2, " ".join(words[:9]), 0), (3, " ".join(words[2:12]) + ", so", 0),
        (4, None, 0), (5, "", 0), (6, "tiny item here and tiny item again", 0), (6, "repeated id", 0),
        (None, "no id but a tiny item", 0), (7, " ".join(words[:5] + ["very"] + words[5:10]), 0),
        (8, "ends with tiny", 0), (9, "item begins here", 0)], "doc_id long, text string, _id int")
    items = spark.createDataFrame([(10, ITEM), (11, "Tiny item!"), (12, None), (13, " - "), (None, "repeated")],
                                  "item_id long, text string")
    index = build_index(docs)
    assert index.select("segment").distinct().count() > 1
    rows = find_passages(index, items).collect()
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit, sorted(r["items"])) for r in rows)
    assert got == [(0, 6, 2, [11]), (1, 16, 14, [10]), (2, 9, 0, []), (3, 11, 10, [10]), (4, 0, 0, []), (5, 0, 0, []),
                   (6, 2, 1, []), (6, 7, 4, [11]), (7, 11, 0, []), (8, 3, 0, []), (9, 3, 0, [])]
    assert {r.doc_id for r in rows if 10 in r.near_items} == {1, 3, 7}
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 7, 8, 9]
    assert find_passages(build_index(docs.limit(0)), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_ids_beyond_doubles_and_matches_within_one_document(spark):
    big = 2 ** 60
    docs = spark.createDataFrame([(big + 1, ITEM), (big + 2, "nothing of it"), (None, "no id"), (big + 3, "here is zeta"),
                                  (big + 4, "yota follows"), (big + 5, "b beta gamma")], "doc_id long, text string")
    items = spark.createDataFrame([(big + 7, ITEM), (2, "zeta yota"), (3, "alpha b beta gamma delta")],
                                  "item_id long, text string")
    found = {r.doc_id: r for r in find_passages(build_index(docs.coalesce(1)), items).collect()}
    assert set(found) == {None, *range(big + 1, big + 6)} and found[big + 1]["items"] == [big + 7]
    assert [i for i, r in found.items() if r.near_items] == [big + 1]
    kept = drop_contaminated(docs, items)
    assert {r.doc_id for r in kept.collect()} == {None, *range(big + 2, big + 6)}
