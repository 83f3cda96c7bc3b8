"""Language identification by unigram piece models summed over all segmentations.

Each language has a probability for every piece of one fixed public vocabulary. A word's
probability is the sum over all ways to cut it into pieces, which the forward algorithm gives
in one pass; a text's is the product over its words. The piece probabilities are fitted by
expectation maximisation on a bounded sample of labelled texts.
"""

from __future__ import annotations

import os
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from growthlens.llm.words import _stream, mix

#: Labelled texts used per language, drawn by a hash of their id.
SAMPLE_TEXTS = 200
#: Up to this length a word's probability stays within a double. Longer ones are scored one by
#: one; only for fitting are they taken in parts of this length.
SHORT_WORD = 32
_ROUNDS = 3
_WORDS_KEPT = 400_000
UNKNOWN = "und"


def _words(text: str) -> list[str]:
    return text.lower().split()


def load_pieces(path: str) -> SimpleNamespace:
    """The vocabulary's pieces as hashes, sorted; pieces that stand for bytes are left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i).lower() for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = sorted({piece for piece in pieces if piece})
    longest = max(map(len, pieces))
    factors = _stream(longest, 7)
    hashes = np.array([int(sum(int(f) * ord(c) for f, c in zip(factors, piece))
                           + (len(piece) << 56)) & (2 ** 64 - 1) for piece in pieces], np.uint64)
    order = np.argsort(hashes)
    known = np.zeros(1 << 20, dtype=bool)
    known[(mix(hashes) >> np.uint64(44)).astype(np.int64)] = True
    return SimpleNamespace(hashes=hashes[order], longest=longest, factors=factors, known=known)


def _matches(totals: np.ndarray, length: int, pieces: SimpleNamespace):
    """Which of these hashed stretches of `length` characters are pieces, and which ones."""
    key = totals + np.uint64(length << 56)
    maybe = np.flatnonzero(pieces.known[(mix(key) >> np.uint64(44)).astype(np.int64)])
    piece = np.minimum(np.searchsorted(pieces.hashes, key[maybe]), len(pieces.hashes) - 1)
    found = pieces.hashes[piece] == key[maybe]
    return maybe[found], piece[found]


def build_lattice(words: list[str], pieces: SimpleNamespace) -> SimpleNamespace:
    """All places where a piece fits into a word, in steps that can be taken at once.

    A character that is no piece of its own may be passed at the price of an unknown one.
    """
    codes = np.frombuffer("".join("▁" + word for word in words).encode("utf-32-le"),
                          dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(word) + 1 for word in words], dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    steps = []
    for offset in range(int(sizes.max(initial=0))):
        live = np.flatnonzero(sizes > offset)
        total = np.zeros(len(live), dtype=np.uint64)
        for length in range(1, pieces.longest + 1):
            fits = sizes[live] >= offset + length
            live, total = live[fits], total[fits]
            if not len(live):
                break
            at = starts[live] + offset
            total = total + codes[at + length - 1] * pieces.factors[length - 1]
            maybe, piece = _matches(total, length, pieces)
            if length == 1:
                every = np.full(len(live), len(pieces.hashes))
                every[maybe] = piece
                maybe, piece = np.arange(len(live)), every
            if len(maybe):
                # Cells of a word: one more than it has characters.
                cell = at[maybe] + live[maybe]
                steps.append((cell, cell + length, piece, live[maybe]))
    cells = starts + np.arange(len(words))
    return SimpleNamespace(steps=steps, first=cells, last=cells + sizes,
                           size=int(sizes.sum()) + len(words))


def forward(lattice: SimpleNamespace, chances: np.ndarray) -> np.ndarray:
    """For every cell and language, the summed probability of all ways to get there."""
    ways = np.zeros((lattice.size, chances.shape[1]))
    ways[lattice.first] = 1
    for begin, end, piece, _ in lattice.steps:
        ways[end] += ways[begin] * chances[piece]
    return ways


def _expected(lattice: SimpleNamespace, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words seen `counts` times per language."""
    ahead = forward(lattice, chances)
    back = np.zeros_like(ahead)
    back[lattice.last] = 1
    for begin, end, piece, _ in reversed(lattice.steps):
        back[begin] += back[end] * chances[piece]
    weight = counts / ahead[lattice.last]
    pieces = np.concatenate([piece for _, _, piece, _ in lattice.steps])
    times = np.concatenate([ahead[begin] * chances[piece] * back[end] * weight[word]
                            for begin, end, piece, word in lattice.steps])
    return np.stack([np.bincount(pieces, column, len(chances)) for column in times.T], axis=1)


def fit(counts: dict[tuple[str, str], int], shares: dict[str, float],
        pieces: SimpleNamespace) -> SimpleNamespace:
    """Piece probabilities per language from how often each (language, word) occurs."""
    languages = sorted(shares)
    words = sorted({word for _, word in counts})
    number = {word: i for i, word in enumerate(words)}
    table = np.zeros((len(words), len(languages)))
    for (language, word), count in counts.items():
        table[number[word], languages.index(language)] = count
    chances = np.full((len(pieces.hashes) + 1, len(languages)), 1 / (len(pieces.hashes) + 1))
    chances[-1] = 1e-7
    for _ in range(_ROUNDS if words else 0):
        total = np.zeros_like(chances)
        for at in range(0, len(words), 20_000):
            part = slice(at, at + 20_000)
            total += _expected(build_lattice(words[part], pieces), chances, table[part])
        # Pieces unseen in one language keep a little of what they have in all.
        total += 0.01 * total.mean(axis=1, keepdims=True) + 1e-3
        chances = total / total.sum(axis=0)
        chances[-1] = 1e-7
    return SimpleNamespace(languages=languages, chances=chances, pieces=pieces,
                           shares=np.array([shares[x] for x in languages]))


def _count_words(batches):
    for batch in batches:
        counts: dict[tuple[str, str], int] = {}
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for word in _words(text):
                for at in range(0, len(word), SHORT_WORD):
                    part = language, word[at:at + SHORT_WORD]
                    counts[part] = counts.get(part, 0) + 1
        if counts:
            language, word = zip(*counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(language), pa.array(word), pa.array(list(counts.values()), pa.int64())],
                ["lang", "word", "n"])


def train(labelled: DataFrame, vocabulary: str, texts_per_language: int = SAMPLE_TEXTS):
    """Fit a model on about `texts_per_language` texts for each value of ``lang``.

    `labelled` needs ``doc_id, text, lang``. The sample is drawn by a hash of the id, so it is
    the same in every run. Rows with a null text or lang are left out.
    """
    labelled = labelled.where("text is not null and lang is not null")
    sizes = {row["lang"]: row["n"] for row in
             labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    sampled = labelled.where("false")
    if sizes:
        limit = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                               for x in (lang, min(1.0, texts_per_language / n))])
        draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
        sampled = labelled.where(draw < limit[F.col("lang")])
    rows = (sampled.select(F.col("lang").cast("string"), F.col("text").cast("string"))
            .mapInArrow(_count_words, "lang string, word string, n long")
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    counts = {(row["lang"], row["word"]): row["n"] for row in rows.toLocalIterator()}
    return fit(counts, {lang: n / total for lang, n in sizes.items()}, load_pieces(vocabulary))


def score_long_word(word: str, model: SimpleNamespace) -> np.ndarray:
    """The logarithm of a word's probability in each language, for a word of any length.

    The forward sums go from character to character and are rescaled at each.
    """
    pieces = model.pieces
    codes = np.frombuffer(("▁" + word).encode("utf-32-le"), np.uint32).astype(np.uint64)
    # Sums for the places up to the longest piece ahead; the first one is always scaled to 1.
    ahead = np.zeros((pieces.longest, model.chances.shape[1]))
    score = np.zeros(model.chances.shape[1])
    for start in range(0, len(codes), 10_000):
        part = min(10_000, len(codes) - start)
        chances = np.zeros((part, *ahead.shape))
        chances[:, 0] = model.chances[-1]
        total = np.zeros(part, np.uint64)
        for length in range(1, min(pieces.longest, len(codes) - start) + 1):
            total = total[:len(codes) - start - length + 1]
            at = start + length - 1
            total = total + codes[at:at + len(total)] * pieces.factors[length - 1]
            where, piece = _matches(total, length, pieces)
            chances[where, length - 1] = model.chances[piece]
        scales = np.empty((part, len(score)))
        for i in range(part):
            ahead += chances[i]
            scales[i] = ahead[0]
            ahead /= scales[i]
            ahead[:-1] = ahead[1:]
            ahead[-1] = 0
        score += np.log(scales).sum(axis=0)
    return score


def score_words(words: list[str], model: SimpleNamespace) -> np.ndarray:
    """The logarithm of each word's probability in each language."""
    lattice = build_lattice([word if len(word) <= SHORT_WORD else "" for word in words],
                            model.pieces)
    scores = np.log(np.maximum(forward(lattice, model.chances)[lattice.last], 1e-300))
    for i, word in enumerate(words):
        if len(word) > SHORT_WORD:
            scores[i] = score_long_word(word, model)
    return scores


def _identify(model):
    def run(batches):
        languages = model.value.languages
        number: dict[str, int] = {}
        scores = np.zeros((0, len(languages)))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            names, chances = [], []
            for at in range(0, len(texts), 500):
                part = [text if text and languages and any(map(str.isalpha, text)) else ""
                        for text in texts[at:at + 500]]
                if len(number) > _WORDS_KEPT:
                    number, scores = {}, scores[:0]
                seen = [[number.setdefault(word, len(number)) for word in _words(text)]
                        for text in part]
                if len(number) > len(scores):
                    new = list(number)[len(scores):]
                    scores = np.concatenate([scores, *(score_words(new[i:i + 50_000], model.value)
                                                       for i in range(0, len(new), 50_000))])
                for words in seen:
                    if not words:
                        names.append(UNKNOWN)
                        chances.append(0.0)
                        continue
                    total = scores[words].sum(axis=0) + np.log(model.value.shares)
                    best = int(total.argmax())
                    names.append(languages[best])
                    chances.append(float(1 / np.exp(total - total[best]).sum()))
            out = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.RecordBatch.from_pydict(out | {"lang_pred": pa.array(names, pa.string()),
                                                    "score": pa.array(chances, pa.float64())})
    return run


def identify(docs: DataFrame, model: SimpleNamespace) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for every text.

    The score is the language's share of the text's probability over all languages. Texts
    that are null or have no letter are `und` with score 0, as all are if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _identify(shared), "doc_id long, lang_pred string, score double")


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out() -> Column:
    """A third of all documents, chosen by id, that the model never learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the other two thirds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = train(docs.where(~held_out()), vocabulary_path())
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred",
                                        "score")
