"""Texts with their middle moved, against a plain version. All texts are made up for the tests."""

import hashlib
import random
import re

import pytest

from growthlens.llm import fill_in_middle


def moved(doc_id, text):
    """The same by hand: cut the list of units, join the parts."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.S)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    rows = [(None, "no id at all"), (1, None), (2, ""), (3, " "), (4, "One"), (5, "a <P> inside"),
            (6, "<S>"), (7, "< S > <p> P>"), (8, "é漢字👩‍👩‍👧 x\x00\r\n"), (9, "twice"), (9, "twice"),
            (9, "the same id, another text"), (10, "word " * 30_000), (11, "x" * 100_000)]
    for i in range(20, 400):
        rows.append((i, "".join(rng.choices("abXY é漢<>PSM\n.", k=rng.randint(1, 40)))))
    return rows


@pytest.mark.parametrize("units", [20_000, 3])
def test_middles_move_and_return(spark, texts, monkeypatch, units):
    monkeypatch.setattr(fill_in_middle, "PIECE_UNITS", units)
    if units < 10:
        texts = [row for row in texts if len(row[1] or "") < 10_000]
    # The further columns clash with those that the operator uses inside.
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts],
                                 "doc_id long, text string, row int, form string").repartition(3)
    key = lambda row: (row[0] is None, row[0] or 0, row[5])
    expected = sorted(((i, *moved(i, t)) for i, t in texts), key=key)
    assert sorted(map(tuple, fill_in_middle.move_middles(docs).collect()), key=key) == expected
    assert {row.form for row in fill_in_middle.move_middles(docs).collect()} == {"plain", "psm", "spm"}

    def digest(text):
        return hashlib.sha256((text or "").encode()).digest()
    found = [(*row[:5], bytes(row[5]), bytes(row[6]))
             for row in fill_in_middle.round_trip(docs, digests=True).collect()]
    by_hand = [(i, *moved(i, t)[:4], digest(moved(i, t)[4]), digest(t)) for i, t in texts]
    assert sorted(found, key=key) == sorted(by_hand, key=key)


def test_restored_texts_and_empty_table(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    restored = [bytes(row.restored).decode() for row in fill_in_middle.round_trip(docs).collect()]
    assert sorted(restored) == sorted(t or "" for _, t in texts)
    assert fill_in_middle.move_middles(docs.where("false")).count() == 0
    assert fill_in_middle.round_trip(docs.where("false")).count() == 0
