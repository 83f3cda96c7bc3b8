"""The corpus pipeline on repeated rows and missing values. All texts are made up for the test."""

from collections import Counter

import corpus_pipeline


def test_repeated_rows_stay_once_and_null_ids_stay(spark, scratch_dir):
    say = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, say("one"), "en")] * 3 + [(None, say("two"), "fr"), (None, say("three"), None),
                                          (1, say("four"), "en"), (2, say("five"), "en"),
                                          (None, None, None), (3, "12 -- 5", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs.selectExpr("*", "cast(length(text) as long) as n_chars").write.parquet(
        f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, say("five"))], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch_dir).collect()
    assert Counter(r.doc_id for r in found) == {1: 2, None: 2}
    assert len({tuple(r.ids) for r in found}) == 4


def test_clashing_columns_and_an_empty_table(spark, scratch_dir):
    say = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(i, f"{say('shared')} {say(f'own{i}x')} {say(f'more{i}x')}", "en", 7) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long").selectExpr(
        "*", "1 as n_words", "2 as n_removed", "3 as _text", "4 as row_key", "5 as cleaned", "6 as docs",
        "7 as `a.b`")
    docs = corpus_pipeline.keep_known_languages(spark, docs, scratch_dir)
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, scratch_dir).collect()}
    assert [len(cut[i].text.split()) for i in range(3)] == [180, 120, 120]
    assert cut[0].n_chars == 7 and cut[1].n_chars == len(cut[1].text)
    assert all(tuple(r)[4:11] == (1, 2, 3, 4, 5, 6, 7) for r in cut.values())
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, n_chars long")
    empty.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
