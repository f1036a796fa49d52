"""Raw documents turned into packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables.  Its result is written to the shared folder and read
again as the input of the next one.  All stages but the last return documents
with their columns as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlens.llm import decontamination, language, packing, pii, simhash
from demandlens.sources.scratch import settle


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a recognised language; texts without letters go."""
    return language.keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark items."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.drop_contaminated(docs, items)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequence of every piece of every document."""
    return packing.pack(docs, F.xxhash64("text"))


STAGES = [
    ("language", identify_language),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the documents table to packed sequences."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, tables_dir), "stage")
    return docs
