"""All stages over a few made-up documents, some of them odd; addresses are made up too."""

import random

import pytest

import corpus_pipeline
from demandlens.session import scratch_path

WORDS = {
    "en": "the of and to in is that for with was on are by this from at which have not river house morning walked".split(),
    "de": "der die und in den von zu das mit sich des auf ist im nicht ein eine als auch haus fluss morgen ging".split(),
}
PASSAGE = "seven grey herons waited beside the frozen mill until somebody finally opened the wooden gate"
COLUMNS = "doc_id long, text string, lang string, source string, _id string, size int, root string, block string"


def prose(lang, seed, words=120):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=words))


def write_tables(spark, docs, items):
    folder = scratch_path(spark, "tables")
    rows = [(i, text, lang, source, "x", None, "y", None) for i, text, lang, source in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def clean():
    return [(i, prose(lang, i), lang, f"s{i % 3}") for i in range(1, 31) for lang in [("en", "de")[i % 2]]]


def test_stages_drop_redact_and_pack(spark, clean):
    docs = clean + [(40, clean[4][1].upper(), "en", "s0"), (41, clean[4][1], None, None), (None, clean[4][1], "de", "s1"),
                    (42, None, "en", "s0"), (43, "", None, "s0"), (44, "12 + 30 = 42", "en", "s0"),
                    (45, f"{prose('en', 45)} {PASSAGE.title()}, {prose('en', 46)}", "en", "s0"),
                    (46, f"{prose('en', 47)} write to ana@post.example today", "en", "s0"),
                    (47, prose("de", 48, 40_000), "de", "s2")]
    folder = write_tables(spark, docs, [(1, PASSAGE), (2, None)])
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = kept.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == columns
        left[name] = sorted(r.doc_id for r in kept.select("doc_id").collect() if r.doc_id)
    whole = [i for i, *_ in clean]
    assert left["language"] == whole + [40, 41, 45, 46, 47]
    assert left["near copies"] == whole + [45, 46, 47]
    assert left["benchmark passages"] == left["personal data"] == whole + [46, 47]
    texts = {r.doc_id: r.text for r in kept.select("doc_id", "text").collect()}
    assert texts[46].endswith("write to [email] today") and texts[1] == clean[0][1]
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(texts)
    pieces = sorted((r.doc_id, r.start, r.text) for r in packed)
    assert {i: "".join(t for d, _, t in pieces if d == i) for i in texts} == texts


def test_empty_tables_give_nothing(spark):
    assert corpus_pipeline.run(spark, write_tables(spark, [], [])).count() == 0
