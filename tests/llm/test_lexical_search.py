"""Ranked search against a plain version. All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from growthlens.llm import lexical_search


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranked(docs, items, best=20):
    own = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    own = [(i, counts, sum(counts.values())) for i, counts in own if counts]
    n, total = len(own), sum(length for _, _, length in own)
    held = Counter(term for _, counts, _ in own for term in counts)
    rows = []
    for item, text in items:
        scores = []
        for i, counts, length in own:
            m = 75 + (25 * length * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                        * ((10**9 * counts[term]) // (1000 * counts[term] + 12 * m))
                        for term in terms(text) if counts[term])
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in
                 enumerate(sorted(scores)[:best], 1)]
    return rows


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(13)
    words = [f"w{i}" for i in range(200)] + ["É", "漢字", "x_y", "Don't", "A1", "a1"]
    odds = [1000 / (i + 1) for i in range(len(words))]
    docs = [(None, "w1 w2 no id"), (1, None), (2, ""), (3, " ._- \x00"), (4, "w1"), (5, "W1 w1"),
            (6, "w190 " * 20_000), (7, "w5 w6 w7"), (7, "w5 w6 w7")]
    docs += [(i, " ".join(rng.choices(words, odds, k=rng.randint(1, 80)))) for i in range(10, 900)]
    docs += [(i, docs[100][1]) for i in range(900, 960)]
    rng.shuffle(docs)
    items = [(1, None), (2, ""), (3, "nothing like it"), (4, "w1"), (5, "w199 W199 w1 w2 w3 w1"),
             (6, docs[50][1]), (6, docs[51][1]), (7, "w190 w5 w6 漢字 é É"), (8, dict(docs)[900])]
    items += [(i, " ".join(rng.choices(words, k=12))) for i in range(10, 40)]
    return docs, items


@pytest.mark.parametrize("text_bytes,terms_at_once,best", [(None, None, 20), (3000, 60, 20), (800, None, 3)])
def test_rankings_equal_scoring_all_documents(spark, tables, monkeypatch, text_bytes, terms_at_once,
                                              best):
    docs, items = tables
    if text_bytes:
        small = lambda batches, slices=lexical_search.text_slices: slices(batches, limit=text_bytes)
        monkeypatch.setattr(lexical_search, "text_slices", small)
    if terms_at_once:
        monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", terms_at_once)
    found = lexical_search.rank_documents(
        # The further columns clash with those that the operator uses inside.
        spark.createDataFrame([(i, t, 1, 2) for i, t in docs],
                              "doc_id long, text string, block int, term int").repartition(3),
        spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int"),
        best)
    assert sorted(map(tuple, found.collect())) == sorted(ranked(docs, items, best))


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame(tables[0], "doc_id long, text string")
    items = spark.createDataFrame(tables[1], "item_id long, text string")
    assert lexical_search.rank_documents(docs.where("false"), items).count() == 0
    assert lexical_search.rank_documents(docs, items.where("false")).count() == 0
    assert lexical_search.rank_documents(docs, items.where("item_id < 3")).count() == 0
