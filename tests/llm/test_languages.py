import os

from demandlens.llm.language import fit, identify, keep_identified


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    model = fit(docs.where("doc_id % 3 != 1"))
    held = docs.where("doc_id % 3 = 1").select("lang", identify("text", model).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in held) > 0.97 * len(held)
    assert 0 < (model.table[:, :-1] != 0).mean() < 0.5


def test_texts_without_letters_and_tables_without_labels(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (3, None, "en"), (4, "12 ½ !?", None),
            (None, "und der hund", None), (2, "der hund und die katze", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit(docs)
    got = [tuple(r[0]) for r in docs.select(identify("text", model)).collect()]
    assert got[2] == got[3] == ("und", 0.0)
    assert all(lang in ("en", "de") and 0 < score <= 1 for lang, score in got[:2] + got[4:])
    assert sorted(r.doc_id or 0 for r in keep_identified(docs).collect()) == [0, 1, 2, 2]
    assert fit(docs.limit(0)).predict("hello") == ("und", 0.0)
