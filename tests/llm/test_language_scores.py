"""A word's score is the sum over all ways to cut it into pieces, whatever its length."""

import math
import time

import numpy as np
import pytest
import sentencepiece

from growthlens.llm import language_id


@pytest.fixture(scope="module")
def model():
    # Made-up words, enough to give two languages different pieces.
    counts = {("a", "winter"): 5, ("a", "window"): 3, ("b", "invierno"): 4, ("b", "ventana"): 6}
    return language_id.fit(counts, {"a": 0.5, "b": 0.5},
                           language_id.load_pieces(language_id.vocabulary_path()))


@pytest.fixture(scope="module")
def numbers(model):
    """Each piece's row in the table of chances."""
    names = sentencepiece.SentencePieceProcessor(model_file=language_id.vocabulary_path())
    known = {names.id_to_piece(i).lower() for i in range(names.get_piece_size())
             if not (names.is_control(i) or names.is_unknown(i) or names.is_byte(i))}
    place = {int(key): i for i, key in enumerate(model.pieces.hashes)}
    found = {}
    for piece in known:
        key = sum(int(f) * ord(c) for f, c in zip(model.pieces.factors, piece))
        found[piece] = place[(key + (len(piece) << 56)) & (2 ** 64 - 1)]
    return found


def segmentations(text):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        for rest in segmentations(text[end:]):
            yield [text[:end], *rest]


def chance(piece, model, numbers):
    if piece in numbers:
        return model.chances[numbers[piece]]
    return model.chances[-1] * (len(piece) == 1)


@pytest.mark.parametrize("word", ["a", "window", "inventar", "xq漢字é"])
def test_all_segmentations_are_summed(word, model, numbers):
    total = sum(np.prod([chance(piece, model, numbers) for piece in pieces], axis=0)
                * np.ones(2) for pieces in segmentations("▁" + word))
    assert language_id.score_words([word], model)[0] == pytest.approx(np.log(total), rel=1e-9)
    assert language_id.score_long_word(word, model) == pytest.approx(np.log(total), rel=1e-9)


def test_long_words_are_scored_whole(model, numbers):
    word = ("windowventana漢" * 8)[:100]
    text = "▁" + word
    # Sums of whole numbers over a common scale can't underflow.
    for language in range(2):
        ways = [1] + [0] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - model.pieces.longest), end):
                share = np.broadcast_to(chance(text[start:end], model, numbers), 2)[language]
                ways[end] += ways[start] * int(share * 2 ** 80) * 2 ** (80 * (end - start - 1))
        expected = math.log(ways[-1]) - 80 * len(text) * math.log(2)
        assert language_id.score_words(["a", word], model)[1][language] == pytest.approx(expected)


def test_a_very_long_word_takes_seconds(model):
    begin = time.process_time()
    score = language_id.score_words(["window" * 30_000], model)[0]
    assert np.isfinite(score).all() and score[0] > score[1]
    assert time.process_time() - begin < 30
