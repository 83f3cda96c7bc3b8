"""Operators on texts against plain versions. All texts here are made up for the tests."""

import os
import random

import pyarrow as pa
import pytest
from brute import shingle_set, similar_groups, without_repeats, words

from growthlens.llm import byte_bpe, decontamination, jaccard_join, language_id, substring_dedup
from growthlens.llm.fm_index import RunIndex


@pytest.fixture(scope="module")
def docs():
    """Near copies, exact copies, shared passages, odd and empty texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(60)]
    say = lambda n: rng.choices(vocabulary, k=n)
    base, passage = say(120), say(30)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "Two words"), (4, "two  WORDS"), (5, "x" * 5000)]
    for i in range(6, 60):
        w = list(base) if i % 3 == 0 else say(rng.randint(1, 150))
        for _ in range(i % 7 if i % 3 == 0 else 0):
            w[rng.randrange(len(w))] = rng.choice(vocabulary)
        if i % 5 == 0:
            w[len(w) // 2:len(w) // 2] = passage
        rows.append((i, "  ".join(w[:10]) + "\n" + " ".join(w[10:])))
    rows += [(100 + i, " ".join(base)) for i in range(30)]
    rows.append((200, " ".join(say(20_000))))
    return rows


@pytest.fixture(scope="module")
def frame(spark, docs):
    """The documents with columns that clash with those the operators use inside."""
    return spark.createDataFrame([(i, t, "k", 1, None) for i, t in docs],
                                 "doc_id long, text string, token string, id int, n long")


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicates_match_all_pairs(frame, docs, size, percent):
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in jaccard_join.near_duplicates(frame, size, percent).collect()}
    assert found == similar_groups(docs, size, percent)


def test_crowds_are_compared_in_blocks(frame, docs, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CROWD", 3)
    monkeypatch.setattr(jaccard_join, "BLOCK", 4)
    monkeypatch.setattr(jaccard_join, "BROADCAST_ROWS", 0)
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(frame, 4, 85).collect()}
    assert found == {i: group for i, (_, group) in similar_groups(docs, 4, 85).items()}


@pytest.mark.parametrize("length", [13, 2])
def test_repeats_are_removed_as_by_hand(frame, docs, length):
    rows = substring_dedup.remove_repeats(frame, length).collect()
    expected = without_repeats(docs, length)
    assert {r.doc_id: words(r.text) for r in rows} == expected
    texts = dict(docs)
    for r in rows:
        assert r.n_words - r.n_removed == len(expected[r.doc_id])
        if not r.n_removed:
            assert r.text == texts[r.doc_id]


def test_small_indexes_give_the_same(frame, docs, monkeypatch):
    monkeypatch.setattr(substring_dedup, "INDEX_WORDS", 50)
    rows = substring_dedup.remove_repeats(frame, 13).collect()
    assert {r.doc_id: words(r.text) for r in rows} == without_repeats(docs, 13)


def test_index_finds_every_occurrence():
    import numpy as np
    codes = np.random.default_rng(3).integers(0, 4, 300)
    index = RunIndex(codes, 5)
    starts = np.array([i for i in range(296) if codes[i:i + 5].all()])
    for start, low, high in zip(starts, *index.search(starts)):
        same = {i for i in range(296) if (codes[i:i + 5] == codes[start:start + 5]).all()}
        assert set(index.order[low:high].tolist()) == same


def test_leaked_items_match_containment(spark, frame, docs, monkeypatch):
    texts = dict(docs)
    items = [(1, " ".join(words(texts[8])[:40])), (2, " ".join(words(texts[200])[900:930]).upper()),
             (3, "nowhere to be found in any of the texts"), (4, "TWO words"), (5, None), (6, ""),
             (7, texts[100]), (8, texts[100])]
    table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc_id int")
    expected = set()
    for item, text in items:
        wanted = shingle_set(text, 5)
        for doc, own in docs:
            common = len(wanted & shingle_set(own, 5))
            if wanted and 100 * common >= 80 * len(wanted):
                expected.add((doc, item, len(wanted), common))
    assert {tuple(r) for r in decontamination.leaked_items(frame, table).collect()} == expected
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 1)
    assert {tuple(r) for r in decontamination.leaked_items(frame, table).collect()} == expected
    assert decontamination.leaked_items(frame, table.where("false")).count() == 0


def test_short_items_are_found_wherever_they_stand():
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(60)) for _ in range(300)]
    for length in (5, 6, 12):
        items = [" ".join(text.split()[i % 40:][:length]) for i, text in enumerate(texts)]
        index = decontamination.index_items(list(range(300)), items, 5)
        found = list(decontamination.find_items(pa.array(texts), index, 80))
        assert found == [(i, i, length - 4, length - 4) for i in range(300)]
    index = decontamination.index_items([1, 2, 3], ["Two words", "two WORDS", "two"], 5)
    found = list(decontamination.find_items(pa.array(["two words", "two words more"]), index, 80))
    assert found == [(0, 1, 1, 1), (0, 2, 1, 1)]


def test_ids_equal_the_reference_encoder_and_decode_back(spark, frame, docs):
    import tiktoken
    path = byte_bpe.rank_path()
    odd = [(300, "aaaa aaaaaa  aa\n\n\n aa\t\x1c \x85 y　z"), (301, "-" * 777 + " " * 50),
           (302, "it's I'LL 12345 ½ é́ 漢字 👩‍👩‍👧"), (303, "<|endoftext|>")]
    table = frame.select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    ranks = {token: i for i, token in enumerate(byte_bpe.load_ranks(path).spelled)}
    plain = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks,
                              special_tokens={})
    texts = dict(docs + odd)
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(table, path), path).collect():
        assert r.ids == plain.encode_ordinary(texts[r.doc_id] or ""), r.doc_id
        assert bytes(r.decoded) == (texts[r.doc_id] or "").encode()


def test_languages_of_held_out_texts(spark, data_root):
    rows = language_id.document_languages(spark, os.path.join(data_root, "sf0.01"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    right, total = rows.join(labels, "doc_id").where("held_out and lang is not null").selectExpr(
        "sum(int(lang = lang_pred))", "count(*)").first()
    assert right >= 0.97 * total


def test_language_of_texts_without_letters_or_labels(spark):
    table = spark.createDataFrame([(1, "the cat and the dog", "en"), (2, "le chat et le chien", "fr"),
                                   (3, "12 -- ½", "en"), (4, None, "fr"), (5, "the dog", None)],
                                  "doc_id long, text string, lang string")
    model = language_id.train(table, language_id.vocabulary_path())
    found = {r.doc_id: r.lang_pred for r in language_id.identify(table, model).collect()}
    assert found == {1: "en", 2: "fr", 3: "und", 4: "und", 5: "en"}
    nothing = language_id.train(table.where("false"), language_id.vocabulary_path())
    assert {r.lang_pred for r in language_id.identify(table, nothing).collect()} == {"und"}


def test_empty_tables(frame):
    none = frame.where("false")
    assert jaccard_join.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert byte_bpe.encode_texts(none, byte_bpe.rank_path()).count() == 0
