"""Each operation applied to its whole table, with the settings used in production.

Every function takes the session and the folder of the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import (decontamination, language, packing, quality, ranking, repeated_lines, secret_scan, shards,
                            simhash, warc)
from demandlens.session import scratch_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats ten consecutive words of a benchmark item."""
    index = decontamination.build_index(_table(spark, tables_dir, "documents"))
    found = decontamination.find_passages(index, _table(spark, tables_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def _listed(spans: str) -> Column:
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.stop)), ',')")


def _counted(kind: str) -> Column:
    return F.expr(f"cast(size(filter(spans, s -> s.rule and s.kind = '{kind}')) as long)").alias(f"n_{kind}")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether it is worth keeping."""
    judged = quality.judge(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", F.col("rejected_by").isNull().alias("kept"), "rejected_by")


def secrets_in_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    found = _table(spark, tables_dir, "documents").select(
        "doc_id", secret_scan.secrets(spark, "text", vocabulary).alias("spans"))
    count = lambda kind: F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secret_scan.KINDS[:3]),
                        F.sha2(_listed("filter(spans, s -> s.kind != 'random')"), 256).alias("base_sha256"),
                        _listed("spans").alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the labelled documents."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1,
                                             F.lit(False)).alias("held_out"))
    found = language.identify("text", language.fit(docs.where("not held_out and doc_id is not null")))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def shuffled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight equal shards, in random order."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shards.shuffle_into_shards(docs).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence of every document; near copies never share one."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source", F.length("text").alias("size"))
    return packing.pack(simhash.near_duplicates(docs, others=("source", "size")), "root", F.col("size"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as web archives, and the records read back from them."""
    folder = scratch_path(spark, "archives")
    warc.archive_pages(_table(spark, tables_dir, "pages"), folder)
    page = lambda urn: F.nullif(F.regexp_replace(urn, "^urn:page:", ""), F.lit("")).cast("long")
    found = spark.read.format("warc").load(folder)
    stored = F.col("record_type") == "response"
    return found.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document when each line stays in its first document only."""
    kept = repeated_lines.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    index = ranking.build_index(_table(spark, tables_dir, "documents"))
    return ranking.rank_documents(index, _table(spark, tables_dir, "benchmark"))
