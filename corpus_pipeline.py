"""Clean a corpus of documents in five stages and encode what is left.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which `run` writes as
Parquet and reads again for the next one. All but the last return the columns of documents and
`ROW_KEY`, which the first stage adds: ids of documents can be null or repeated, so rows are told
apart by this key alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from growthlens.llm import (byte_bpe, decontamination, jaccard_join, language_id,
                            substring_dedup)
from growthlens.llm.storage import RunFolder

#: A number unique to each row of the corpus. A column that has this name before is replaced.
ROW_KEY = "_corpus_row"


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, which have no language; learn from all labels."""
    # Written first, as the keys could differ each time they are computed.
    docs = RunFolder(spark, "corpus-rows").keep(
        docs.withColumn(ROW_KEY, F.monotonically_increasing_id()), "documents")
    keyed = _with_key_as_id(docs)
    model = language_id.train(keyed, language_id.vocabulary_path())
    known = (language_id.identify(keyed, model)
             .where(F.col("lang_pred") != language_id.UNKNOWN))
    return _rows_of(docs, known, "left_semi")


def _with_key_as_id(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", F.col(ROW_KEY))


def _rows_of(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Documents whose row key is, or is not, a ``doc_id`` of `found`."""
    keys = found.select(F.col("doc_id").alias(ROW_KEY))
    return docs.join(keys, ROW_KEY, how).select([f"`{name}`" for name in docs.columns])


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    groups = jaccard_join.near_duplicates(docs, size=5, percent=80, id_col=ROW_KEY)
    return _rows_of(docs, groups.where("doc_id = component_id"), "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop emptied documents."""
    cleaned = substring_dedup.remove_repeats(docs, 50, id_col=ROW_KEY).where(
        "n_words = 0 or n_removed < n_words")
    changed = F.col("cleaned.n_removed") > 0
    new = {"text": F.col("cleaned.text"), "n_chars": F.when(
        changed, F.length("cleaned.text").cast("long")).otherwise(F.col("docs.n_chars"))}
    return (docs.alias("docs").join(cleaned.alias("cleaned"), F.col(f"docs.{ROW_KEY}")
                                    == F.col("cleaned.doc_id"))
            .select([new.get(name, F.col(f"docs.`{name}`")).alias(name) for name in docs.columns]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontamination.leaked_items(_with_key_as_id(docs), items, size=5, percent=80)
    return _rows_of(docs, leaks, "left_anti")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return byte_bpe.encode_texts(docs, byte_bpe.rank_path())


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = RunFolder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = folder.keep(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
