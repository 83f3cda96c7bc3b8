"""Token ids of documents in ORC files, written in document order and read back by stripe.

ORC packs integer columns in runs and keeps row indexes and Bloom filters on document ids, so
a reader skips the stripes and row groups that cannot hold a wanted document.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from growthlens.llm.storage import RunFolder

_TEXTS_AT_ONCE = 2000
_WORDS_KEPT = 600_000
_MARK = "\x01"


def _encode_words(tokenizer: tokenizers.Tokenizer, words: list[str]) -> Iterator[tuple[str, bytes]]:
    """Each word with its ids as 32-bit integers.

    A call costs the tokenizer more than a word does, so words go in together, each closed by a
    character that is a token of its own between spaces. Words holding that character go alone.
    """
    for word in words:
        if _MARK in word:
            ids = tokenizer.encode(word, add_special_tokens=False).ids
            yield word, np.array(ids, np.int32).tobytes()
    words = [word for word in words if _MARK not in word]
    mark, = tokenizer.encode(_MARK, add_special_tokens=False).ids
    close = f" {_MARK} "
    for start in range(0, len(words), 20_000):
        part = words[start:start + 20_000]
        found = tokenizer.encode_batch_fast(
            [close.join([*part[at:at + 100], ""]) for at in range(0, len(part), 100)],
            add_special_tokens=False)
        ids = np.fromiter(chain.from_iterable(one.ids for one in found), np.int32)
        ends = np.flatnonzero(ids == mark)
        starts = np.r_[0, ends[:-1] + 1]
        data = ids.tobytes()
        for word, lo, hi in zip(part, (starts * 4).tolist(), (ends * 4).tolist(), strict=True):
            yield word, data[lo:hi]


def _encode(definition, end_id: int):
    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = tokenizers.Tokenizer.from_str(definition.value)
        tokenizer.encode_special_tokens = True
        known: dict[str, bytes] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, _TEXTS_AT_ONCE):
                batch = whole.slice(at, _TEXTS_AT_ONCE)
                # The tokenizer drops white space and joins nothing across it, so a text's ids
                # are those of its words.
                texts = pc.replace_substring(batch.column("text").fill_null(""), "\n", " ")
                texts = pc.split_pattern(texts, " ")
                words = texts.flatten().dictionary_encode()
                distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
                if len(known) > _WORDS_KEPT:
                    known = {}
                known.update(_encode_words(tokenizer, [w for w in distinct if w not in known]))
                found = pa.array([known[word] for word in distinct],
                                 pa.large_binary()).take(words.indices)
                _, word_starts, data = found.buffers()
                ends = (np.frombuffer(word_starts, np.int64) // 4)[texts.offsets.to_numpy()[1:]]
                ids = np.insert(np.frombuffer(data or b"", np.int32), ends, end_id)
                starts = pa.array(np.r_[0, ends + np.arange(1, len(ends) + 1)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.ListArray.from_arrays(starts, pa.array(ids))],
                    ["doc_id", "ids"])
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Write ``doc_id, ids, part`` as ORC, in ascending order of the ids of documents.

    Every document's ids end with `end_id`; a null text has no others. Strings that look like
    special tokens are ordinary text. ``part`` numbers the files in document order.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encode(definition, end_id), "doc_id long, ids array<int>")
     .withColumn("part", F.spark_partition_id())
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", "2000")
     .option("compression", "zstd").orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored ids, of all documents or of a few; then most stripes are skipped."""
    tokens = spark.read.schema("doc_id long, ids array<int>, part int").orc(path)
    return tokens if doc_ids is None else tokens.where(F.col("doc_id").isin(doc_ids))


def _checksums(batches):
    for batch in batches:
        ids = batch.column("ids")
        values = ids.flatten().to_numpy().astype("<u4", copy=False)
        ends = np.cumsum(ids.value_lengths().to_numpy())
        sums = [zlib.crc32(values[lo:hi]) for lo, hi in zip(np.r_[0, ends[:-1]], ends)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"),
             ids.value_lengths().cast(pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "part", "n_tokens", "ids_crc32"])


def describe_tokens(tokens: DataFrame, folder: RunFolder) -> DataFrame:
    """Per stored document, its place in the sequence of all ids, its length and checksum."""
    rows = folder.keep(tokens.mapInArrow(
        _checksums, "doc_id long, part int, n_tokens long, ids_crc32 long"), "checksums")
    # Places are counted within each file, then moved by what the files before it hold.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total"))
                          .alias("before"))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("doc_id")
                                    .rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("start", within - F.col("n_tokens")).join(before, "part")
            .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens",
                    "ids_crc32"))


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def stored_token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids and describe what the files hold."""
    folder = RunFolder(spark, "token-store")
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), f"{folder.path}/tokens",
                 tokenizer_path())
    return describe_tokens(read_tokens(spark, f"{folder.path}/tokens"), folder)
