"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

All distinct words of a part of the corpus are laid out as one sequence of tokens. An
inverted index from token pair to positions says where each merge applies; merges are taken in
rank order, each at all its positions, and only the pairs beside a merge are looked up again.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
import regex
from pyspark.sql import DataFrame, SparkSession

from growthlens.llm.batches import text_slices

#: How a text is split before merging; no merge crosses a split.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
           r"|\s+(?!\S)|\s+")
#: Bytes of text that an encoder works on at a time, or one text.
_TEXT_AT_ONCE = 2_000_000
#: Characters of text whose ids an encoder remembers.
_CHARS_KEPT = 4_000_000
_PAIRS_AT_ONCE = 500_000
_NO_PAIR = np.iinfo(np.int32).max


def load_ranks(path: str) -> SimpleNamespace:
    """A rank file's tokens and, for each pair of tokens that makes up a token, its rank.

    Each line holds a token's bytes in base64 and its rank. A Spark reader isn't needed: the
    file is read where the job is planned, and its size is that of a vocabulary.
    """
    tokens: dict[bytes, int] = {}
    with open(path, "rb") as lines:
        for line in lines:
            if line.strip():
                token, rank = line.split()
                tokens[base64.b64decode(token)] = int(rank)
    top = max(tokens.values()) + 1
    keys, ranks, early = [], [], np.zeros(top, dtype=bool)
    for token, rank in tokens.items():
        for cut in range(1, len(token)):
            left, right = tokens.get(token[:cut]), tokens.get(token[cut:])
            if left is not None and right is not None:
                keys.append(left * top + right)
                ranks.append(rank)
                # A token can be part of one that is merged before it.
                early[left] |= left > rank
                early[right] |= right > rank
    order = np.argsort(keys)
    spelled = [b""] * top
    for token, rank in tokens.items():
        spelled[rank] = token
    return SimpleNamespace(top=top, spelled=spelled, early=early, keys=np.array(keys)[order],
                           ranks=np.array(ranks, np.int32)[order],
                           single=np.array([tokens[bytes([b])] for b in range(256)], np.int32))


def _pair_ranks(left: np.ndarray, right: np.ndarray, ranks: SimpleNamespace) -> np.ndarray:
    if len(left) > _PAIRS_AT_ONCE:
        return np.concatenate([_pair_ranks(left[at:at + _PAIRS_AT_ONCE], right[at:at + _PAIRS_AT_ONCE],
                                           ranks) for at in range(0, len(left), _PAIRS_AT_ONCE)])
    key = left.astype(np.int64) * ranks.top + right
    at = np.minimum(np.searchsorted(ranks.keys, key), len(ranks.keys) - 1)
    return np.where((ranks.keys[at] == key) & (left >= 0) & (right >= 0), ranks.ranks[at],
                    _NO_PAIR)


def merge_words(words: list[bytes], ranks: SimpleNamespace) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words in a row, and each word's start among them."""
    sizes = np.array([len(word) for word in words], dtype=np.int64)
    data = np.frombuffer(b"".join(words), dtype=np.uint8)
    n = len(data)
    # 32 bits are enough for the positions of one part of a corpus and halve the memory.
    word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    token = np.r_[ranks.single[data], np.int32(-1)]
    # Position n stands for "no neighbour".
    after, before = np.arange(1, n + 2, dtype=np.int32), np.arange(-1, n, dtype=np.int32)
    edge = np.flatnonzero(word[1:] != word[:-1]) if n else np.zeros(0, np.int64)
    after[edge], before[edge + 1], before[0], after[n] = n, n, n, n
    alive = np.ones(n + 1, dtype=bool)
    alive[n] = False
    pair = np.r_[_pair_ranks(token[:n], token[after[:n]], ranks), np.int32(_NO_PAIR)]

    places: dict[int, list[np.ndarray]] = {}
    turns: list[int] = []

    def enter(at: np.ndarray) -> None:
        """Add positions to the index under the rank of the pair that begins there."""
        at = at[pair[at] != _NO_PAIR]
        if not len(at):
            return
        at = at[np.argsort(pair[at], kind="stable")]
        rank = pair[at]
        cuts = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1], True]).tolist()
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            key = int(rank[lo])
            if key not in places:
                places[key] = []
                heapq.heappush(turns, key)
            places[key].append(at[lo:hi])

    enter(np.arange(n, dtype=np.int32))
    while turns:
        rank = heapq.heappop(turns)
        at = places.pop(rank)
        at = np.unique(np.concatenate(at)) if len(at) > 1 else at[0]
        at = at[alive[at] & (pair[at] == rank)]
        if not len(at):
            continue
        if ranks.early[rank] and len(at) > 1:
            # What this merge makes may have to merge first, so take one per word and turn.
            ready = np.r_[True, word[at[1:]] != word[at[:-1]]]
        else:
            # Of pairs that overlap in a row, take every other one from the left.
            linked = np.r_[False, after[at[:-1]] == at[1:]]
            count = np.arange(len(at))
            ready = (count - np.maximum.accumulate(np.where(linked, 0, count))) % 2 == 0
        later, at = at[~ready], at[ready]
        gone = after[at]
        follower = after[gone]
        token[at], after[at], before[follower] = rank, follower, at
        alive[gone] = False
        token[n], before[n] = -1, n
        previous = before[at]
        previous = previous[previous < n]
        pair[at] = _pair_ranks(token[at], token[after[at]], ranks)
        pair[previous] = _pair_ranks(token[previous], token[after[previous]], ranks)
        enter(np.concatenate([at, previous, later]))
    left = np.flatnonzero(alive)
    return token[left], np.searchsorted(word[left], np.arange(len(words) + 1))


class Encoder:
    """Encodes texts and remembers the stretches of text it has met."""

    def __init__(self, ranks: SimpleNamespace):
        self.ranks = ranks
        self.split = regex.compile(PATTERN)
        # A space before a visible character always begins a new piece.
        self.cut = re.compile(r"(?= \S)")
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.chars = 0
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, chunks: list[str]) -> None:
        pieces = [[piece.encode() for piece in self.split.findall(chunk)] for chunk in chunks]
        known = {piece: None for own in pieces for piece in own}
        words = list(known)
        ids, starts = merge_words(words, self.ranks)
        place = {piece: i for i, piece in enumerate(words)}
        flat = np.array([place[piece] for own in pieces for piece in own], dtype=np.int64)
        sizes = np.diff(starts)[flat]
        joined = ids[_ranges(starts[:-1][flat], sizes)]
        ends = np.r_[0, np.cumsum(sizes)][np.cumsum([len(own) for own in pieces])]
        self.starts = np.concatenate([self.starts, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, joined.astype(np.int32)])
        for chunk in chunks:
            self.number[chunk] = len(self.number)
            self.chars += len(chunk)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and each text's start among them."""
        if self.chars > _CHARS_KEPT:
            self.forget()
        chunks = [self.cut.split(text) if text else [] for text in texts]
        new = {chunk: None for own in chunks for chunk in own if chunk not in self.number}
        if new:
            self._learn(list(new))
        which = np.fromiter((i for own in chunks for i in map(self.number.__getitem__, own)),
                            dtype=np.int64)
        sizes = self.starts[which + 1] - self.starts[which]
        ids = self.ids[_ranges(self.starts[which], sizes)]
        return ids, np.r_[0, np.cumsum(sizes)][np.r_[0, np.cumsum([len(own) for own in chunks])]]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, in a row."""
    total = np.cumsum(sizes)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + sizes, sizes)


def _spell(ids: pa.ListArray, ranks: SimpleNamespace) -> pa.Array:
    spell = ranks.spelled.__getitem__
    return pa.array([b"".join(map(spell, own.values.to_numpy().tolist())) if own.is_valid else None
                     for own in ids], pa.binary())


def _encode(ranks, decode: bool):
    def run(batches):
        encoder = Encoder(ranks.value)
        for batch in text_slices(batches, limit=_TEXT_AT_ONCE):
            ids, starts = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            columns = {"doc_id": batch.column("doc_id"),
                       "ids": pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids))}
            if decode:
                columns["decoded"] = _spell(columns["ids"], ranks.value)
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _decode(ranks):
    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"),
                                              _spell(batch.column("ids"), ranks.value)],
                                             ["doc_id", "ids", "decoded"])
    return run


def encode_texts(docs: DataFrame, rank_file: str, decode: bool = False) -> DataFrame:
    """Return ``doc_id, ids``: the token ids of every whole text; a null text has none.

    Texts that look like special tokens are ordinary text. With `decode`, a column ``decoded``
    holds the bytes that the ids stand for, made in the same pass.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(load_ranks(rank_file))
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        _encode(ranks, decode), "doc_id long, ids array<int>" + (", decoded binary" if decode else ""))


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Return ``doc_id, ids, decoded``: the bytes that the ids stand for; null ids give null."""
    ranks = encoded.sparkSession.sparkContext.broadcast(load_ranks(rank_file))
    return encoded.select("doc_id", "ids").mapInArrow(
        _decode(ranks), "doc_id long, ids array<int>, decoded binary")


def rank_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_texts(docs, rank_path(), decode=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
