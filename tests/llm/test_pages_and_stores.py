"""Pages, archives, vectors, token files and conversations. All rows are made up for the tests."""

import zlib

import numpy as np
from tokenizers import Tokenizer

from growthlens.llm import html_text, quote_links, token_store, vector_search, warc
from growthlens.llm.storage import RunFolder


def test_main_text_leaves_out_the_rest():
    page = ("<html><head><title>t</title></head><body><header>Site</header><nav><a>x</a></nav>"
            "<div class='cookie-notice'>ok?</div><article><header><h1>A &amp; b</h1></header>"
            "<p>one\n two<p>th<b>re</b>e<br>four<script>if (a<b) '</p>'</script>"
            "<form>no</form><ul><li>5<li>6</ul><div class=comments>bad</div></article>"
            "<footer>f</footer>")
    assert html_text.main_text(page, set()) == "A & b\none two\nthree four\n5\n6"
    assert html_text.main_text("", set()) == ""
    assert html_text.main_text("<p>only&nbsp;text <", set()) == "only text <"


def test_names_of_a_layout_do_not_make_a_page_noise():
    story, rest = "<p>The whole story</p>", "<div class=sidebar>x</div><div id=comments>bad</div>"
    for page in (f"<html class=no-banner><body class='has-sidebar menu-open'>{story}{rest}",
                 f"<article class='post has-comments tag-social'>{story}{rest}</article>",
                 f"<main class=search-results>{story}</main>{rest}",
                 f"<div class='content with-sidebar'>{story}{rest}</div>",
                 f"<div class='page sidebar-left'><article>{story}</article>{rest}</div><p>Site</p>",
                 f"<div role=main class=sidebar-left>{story}{rest}</div>"):
        assert html_text.main_text(page, set()) == "The whole story", page
    teasers = "<div class=related><article>Other</article></div>"
    replies = "<div id=comments><article class=comment-body>A much longer reply</article></div>"
    for kind in ("div", "article"):
        page = f"<{kind}>{story}</{kind}>{teasers}{replies}"
        assert html_text.main_text(page, set()) == "The whole story"


def test_an_article_keeps_what_is_only_named_like_noise():
    kept = ("<h2 id=related-work>Related work</h2><p class=notice-period>Three months</p>"
            "<section id='search-for-life'><p>Is there life?</p></section>"
            "<p>So <math><mi>a</mi><mo>=</mo><mn>1</mn></math> holds</p>")
    noise = ("<div class=related-posts>More</div><div id=share-buttons>Post it</div>"
             "<div class='ad ad-slot-3'>Buy</div><section class=comments>Bad</section>")
    assert html_text.main_text(f"<article>{kept}{noise}</article>", set()) == (
        "Related work\nThree months\nIs there life?\nSo a=1 holds")


def test_branches_equal_on_all_pages_of_a_site_are_cut(spark):
    page = "<div class=top>Always the same</div><div class=story><p>Story {0}</p><p>Common</p></div>"
    rows = [(i, f"https://a.example/{i}", page.format(i), "x") for i in range(12)]
    rows += [(50, None, None, "x"), (51, "https://b.example/", page.format(1), "x")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string, host string")).collect()}
    assert found[3] == "Story 3\nCommon"
    assert found[50] == ""
    assert found[51] == "Always the same\nStory 1\nCommon"


def test_copies_of_a_story_do_not_make_stories_a_notice(spark):
    page = ("<div class=top>Always the same</div><div class=date>Day {0}</div>"
            "<div class=story>The story number {1} of this site</div>")
    rows = [(i, f"https://a.example/{i}", page.format(i, max(i, 80))) for i in range(100)]
    found = html_text.extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        i: f"Day {i}\nThe story number {max(i, 80)} of this site" for i in range(100)}


def test_an_article_beside_a_fixed_line_is_kept(spark):
    page = ("<p>Visitor {0}</p><div class=page><p>Always the same</p>"
            "<article><p>Story {0}</p></article></div>")
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(12)]
    found = html_text.extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(12)}


def test_archives_hold_each_payload_once(spark, scratch_dir):
    rows = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None),
            (4, "http://d", ""), (5, "http://e", "x\r\n\r\nWARC/1.1\r\n\r\n"), (6, "http://f", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch_dir}/all", "2026-01-01T00:00:00Z")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/all").collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 6, 2: 6, 3: 4, 4: None, 5: None, 6: None}
    assert [found[i].payload_bytes for i in range(1, 7)] == [9, 9, 0, 0,
                                                             len(rows[4][2]), 9]
    assert found[1].payload_digest == found[6].payload_digest
    assert found[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    warc.write_archives(pages, f"{scratch_dir}/large", "2026-01-01T00:00:00Z", min_bytes=5)
    kinds = {r.page_id: r.record_type for r in warc.read_archives(spark, f"{scratch_dir}/large").collect()}
    assert kinds[3] == kinds[4] == "response" and kinds[1] == "revisit"


def test_nearest_vectors_match_a_full_sort(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).tolist() for i in range(200)}
    vectors |= {i: vectors[5] for i in range(200, 240)}
    vectors |= {300: None, 301: [1.0] * 7 + [None], 302: [float("nan")] * 8, 303: [1e9] * 8,
                304: [1.0, 2.0]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v)).astype(object) for i, v in vectors.items()
             if v and all(x is not None and np.isfinite(x) for x in v)}
    queries = [i for i in whole if i % 20 == 0 or i > 300]
    expected = set()
    for q in queries:
        scores = sorted((-int(sum(whole[q] * v)), i) for i, v in whole.items()
                        if i != q and len(v) == len(whole[q]))
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)}
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 7)
    found = vector_search.nearest_vectors(table, table.where("vec_id % 20 = 0 or vec_id > 300"))
    assert {tuple(r) for r in found.collect()} == expected


def test_token_files_hold_all_ids_in_order(spark, scratch_dir):
    texts = {7: "Hello,  World\nhello", 2: None, 5: "", 9: "it's <|endoftext|> É", 1: "a " * 3000,
             3: "b\x01 \x01 c\x01d \n e\u0301"}
    table = spark.createDataFrame([(i, t, 3) for i, t in texts.items()], "doc_id long, text string, part int")
    token_store.write_tokens(table, f"{scratch_dir}/ids", token_store.tokenizer_path())
    stored = token_store.read_tokens(spark, f"{scratch_dir}/ids")
    tokenizer = Tokenizer.from_file(token_store.tokenizer_path())
    tokenizer.encode_special_tokens = True
    expected, start = [], 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = token_store.describe_tokens(stored, RunFolder(spark, "test-tokens"))
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert token_store.read_tokens(spark, f"{scratch_dir}/ids", [7]).count() == 1


def test_replies_follow_what_they_quote(spark):
    rows = [(1, 0, "user", "First line\nsecond line"), (1, 1, "assistant", "> first  LINE\nAn answer"),
            (1, 2, "user", ">> First line\n> An answer\n\nThanks"), (1, 3, "user", "New topic"),
            (1, 4, "assistant", "> never said\nHm"), (2, 0, "user", "> An answer\nother thread"),
            (2, 1, None, None), (2, None, "user", "lost"), (1, 0, "user", "First line\nsecond line")]
    found = quote_links.link_quotes(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string")).collect()
    places = {(r.conv_id, r.turn): (r.root_turn, r.depth, r.parent_turn, r.text) for r in found}
    assert len(found) == len(rows)
    assert places == {(1, 0): (0, 0, None, "First line\nsecond line"), (1, 1): (0, 1, 0, "An answer"),
                      (1, 2): (0, 2, 1, "Thanks"), (1, 3): (3, 0, None, "New topic"),
                      (1, 4): (4, 0, None, "Hm"), (2, 0): (0, 0, None, "other thread"),
                      (2, 1): (1, 0, None, None), (2, None): (None, 0, None, "lost")}
