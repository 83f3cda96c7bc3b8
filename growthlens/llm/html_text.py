"""The main text of web pages, with a style tree per site.

All pages of a host are merged into one tree of element styles. A branch whose layout and
content hardly differ from page to page says nothing about a page and is cut from every page.
Menus, adverts and the like can also differ on each page, so elements that their tag, class,
id or role names as such are cut as well.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from growthlens.llm.storage import RunFolder

#: A style branch is cut if its importance, from 0 (the same on all pages) to 1, is below this.
LEAST_IMPORTANCE = 0.3
#: Different pages that must have a branch before its importance can be judged.
LEAST_PAGES = 8
#: Branches or blocks that may be sent to every executor; beyond it pages are joined by host.
BROADCAST_ROWS = 100_000
_PAGES_AT_ONCE = 500

_TOKEN = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"""
                    r"""((?:[^>"']|"[^"]*"|'[^']*')*)>|[^<]+|<""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_MAIN = re.compile(r"""\b(?:id|role)\s*=\s*(?:"main"|'main'|main(?![^\s/]))""", re.I)
_WORD = re.compile(r"[A-Za-z][a-z]+|[A-Z]+(?![a-z])")
_RAW = {"script", "style", "template", "noscript", "textarea", "title", "svg", "iframe", "object",
        "select", "button", "canvas", "head"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source",
         "track", "wbr"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "caption", "center", "dd",
           "details", "dialog", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer",
           "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "html", "li", "main",
           "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
           "th", "thead", "tr", "ul"}
_NOISE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
#: Words in a class, id or role that name something other than the article.
_NOISE = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs",
          "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "consent",
          "disqus", "footer", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar",
          "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related",
          "replies", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor",
          "sponsored", "subscribe", "toolbar", "widget"}
#: Words that say how or where something is shown. Inside an article a name counts only if it has
#: no other words beside those above: `related-posts` is noise there, `related-work` is not.
_SHOWN = {"area", "articles", "bar", "block", "body", "bottom", "box", "button", "buttons", "card",
          "center", "column", "container", "content", "form", "header", "icons", "inline", "inner",
          "item", "items", "label", "left", "link", "links", "list", "main", "media", "outer", "panel",
          "post", "posts", "right", "section", "site", "slot", "small", "stories", "text", "thread",
          "title", "top", "unit", "wrap", "wrapper"}
#: What follows these in a name tells what an element has or lacks, not what it is.
_HAVING = {"has", "with", "no", "without"}
#: Names of single replies, which are often articles of their own.
_REPLIES = {"comment", "comments", "replies"}
_WHOLE = {"html", "body", "main", "article"}
#: An opening tag of the same kind ends these.
_CLOSED_BY = {"p": _BLOCKS - {"td", "th", "tr", "tbody", "thead", "tfoot", "caption"},
              "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
              "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}


def _is_named_noise(names: str, in_article: bool) -> bool:
    """Whether a class, id or role names noise; `has-sidebar` and the like don't."""
    for name in names.split():
        words = [word.lower() for word in _WORD.findall(name)]
        if in_article and not _NOISE.union(_SHOWN).issuperset(words):
            continue
        for word in words:
            if word in _HAVING:
                break
            if word in _NOISE:
                return True
    return False


def page_blocks(page: str) -> list[tuple[tuple[str, ...], bool, bool, str]]:
    """Blocks of text in page order: style path, noise, inside an article, text.

    An element around an article can be named after its layout, as in `sidebar-left`. So if
    elements named as noise hold articles, and no less text than stands outside all such
    elements, they are taken for the page itself.
    """
    around: set[int] = set()
    blocks = list(_named_blocks(page, around))
    inside = outside = 0
    for _, noise, _, text, named in blocks:
        if not noise and not named:
            outside += len(text)
        elif not noise and around.issuperset(named):
            inside += len(text)
    wraps = around if inside >= outside else set()
    return [(path, noise or not wraps.issuperset(named), article, text)
            for path, noise, article, text, named in blocks]


def _named_blocks(page: str, around: set[int]) -> Iterator[tuple]:
    """Blocks with noise by tag only, and the places of the elements named as noise around them.

    Adds to `around` those of these elements that hold an article.
    """
    stack: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
    text: list[str] = []
    at, size = 0, len(page)

    def block():
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            yield tuple(x[1] for x in stack[1:]), stack[-1][2], stack[-1][3], words, stack[-1][4]

    while at < size:
        token = _TOKEN.match(page, at)
        at = token.end()
        tag = token[2]
        if tag is None:
            if page[token.start()] != "<" or at - token.start() == 1:
                text.append(token[0])
            continue
        tag = tag.lower()
        if tag in _RAW:
            if not token[1] and not token[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>" if tag != "head" else r"</head\s*>|(?=<body\b)",
                                 re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in ("script", "style", "template", "textarea"):
                    at = size
            continue
        if tag == "br":
            text.append(" ")
        if tag in _VOID or tag not in _BLOCKS:
            continue
        yield from block()
        if token[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in _CLOSED_BY.get(stack[-1][0], ()):
            stack.pop()
        names = " ".join(x for found in _NAMES.findall(token[3]) for x in found if x)
        words = {word.lower() for word in _WORD.findall(names)} if names else set()
        _, _, noise, article, named = stack[-1]
        noise |= tag in _NOISE_TAGS or tag == "header" and not article
        main = tag in ("article", "main") or "main" in words and bool(_MAIN.search(token[3]))
        if main and not noise and not words & _REPLIES:
            around.update(named)
        elif words & _NOISE and not main and tag not in _WHOLE and _is_named_noise(names, article):
            named += (at,)
        article |= main or "main" in words
        stack.append((tag, f"{tag}.{'.'.join(sorted(words))}" if words else tag, noise, article,
                      named))
    yield from block()


def main_text(page: str, cut: set[str]) -> str:
    """Text of the article without noise, or of all blocks but noise and the branches to cut.

    Branches are judged by what stands outside articles, so they say nothing about an article
    that lies in one of them.
    """
    blocks = [x for x in page_blocks(page) if not x[1]]
    own = [text for _, _, article, text in blocks if article]
    return "\n".join(own or [
        text for path, _, _, text in blocks
        if not cut or not any("/".join(path[:i + 1]) in cut for i in range(len(path)))])


def _digest(parts: list[str]) -> int:
    found = hashlib.blake2b("\n".join(parts).encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(found, "little", signed=True)


_STYLES = pa.schema([
    ("host", pa.string()), ("page", pa.int64()),
    ("blocks", pa.list_(pa.struct([("place", pa.int64()), ("block", pa.int64()),
                                   ("first", pa.bool_())]))),
    ("branches", pa.list_(pa.struct([("branch", pa.string()), ("layout", pa.int64()),
                                     ("content", pa.int64())])))])


def _page_styles(host: str, blocks: list[tuple]) -> dict:
    """Digests of a page's blocks, longest first, and of what each style branch holds."""
    branches: dict[str, tuple[list[str], list[str]]] = {}
    for path, _, _, text in blocks:
        for depth in range(1, len(path) + 1):
            layout, content = branches.setdefault("/".join(path[:depth]), ([], []))
            layout.append("/".join(path[depth:]))
            content.append(text)
    found: dict[int, dict] = {}
    places: set[int] = set()
    for path, _, _, text in sorted(blocks, key=lambda x: -len(x[3])):
        place, block = _digest(list(path)), _digest([*path, text])
        found.setdefault(block, {"place": place, "block": block, "first": place not in places})
        places.add(place)
    return {"host": host, "page": _digest([text for *_, text in blocks]),
            "blocks": list(found.values()),
            "branches": [{"branch": branch, "layout": _digest(layout), "content": _digest(content)}
                         for branch, (layout, content) in branches.items()]}


def _styles(batches):
    for whole in batches:
        for at in range(0, whole.num_rows, _PAGES_AT_ONCE):
            rows = []
            batch = whole.slice(at, _PAGES_AT_ONCE)
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # An article is what the page is about, however often it is copied.
                blocks = [x for x in page_blocks(page or "") if not x[1] and not x[2]]
                if blocks:
                    rows.append(_page_styles(host, blocks))
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _STYLES)


def _add_lists(pages: DataFrame, lists: DataFrame, name: str) -> DataFrame:
    """Add the list `name` of each page's host, null if it has none."""
    small = lists.agg(F.coalesce(F.sum(F.size(name)), F.lit(0))).first()[0] <= BROADCAST_ROWS
    return pages.join(F.broadcast(lists) if small else lists, "host", "left")


def low_branches(pages: DataFrame, folder: RunFolder) -> DataFrame:
    """Style branches ``host, branch`` that hold much the same on all pages of their host.

    A branch's importance is the entropy of its layouts or of its contents over the host's
    different pages, whichever is larger, as a share of the most it could be. Pages with the
    same longest block are copies and count as one, or a story copied often would look like a
    notice. Blocks that stand on every page with their place are notices and tell no pages apart.
    """
    styles = folder.keep(pages.mapInArrow(
        _styles, "host string, page long, blocks array<struct<place: long, block: long, "
        "first: boolean>>, branches array<struct<branch: string, layout: long, content: long>>"),
        "styles")
    seen = (styles.select("host", F.inline("blocks")).groupBy("host", "place", "block")
            .agg(F.count("*").alias("n"), F.count_if("first").alias("first")))
    fixed = folder.keep(
        seen.where(F.col("n") >= LEAST_PAGES)
        .join(seen.groupBy("host", "place").agg(F.sum("first").alias("pages")), ["host", "place"])
        .where("n = pages").groupBy("host").agg(F.collect_list("block").alias("fixed")), "fixed")
    longest = F.expr("get(filter(blocks, x -> not coalesce(array_contains(fixed, x.block), false)),"
                     " 0).block")
    held = (_add_lists(styles, fixed, "fixed")
            .select("host", F.coalesce(longest, "page").alias("page"), F.inline("branches"))
            .distinct())
    total = held.groupBy("host", "branch").agg(F.count("*").alias("pages")).where(
        F.col("pages") >= LEAST_PAGES)
    for kind in ("layout", "content"):
        counts = held.groupBy("host", "branch", kind).agg(F.count("*").alias("n"))
        spread = counts.groupBy("host", "branch").agg(
            F.sum(F.col("n") * F.log("n")).alias("s"), F.sum("n").alias("m")).where("m > 1")
        total = total.join(spread.select("host", "branch", (
            1 - F.col("s") / (F.col("m") * F.log("m"))).alias(kind)), ["host", "branch"])
    return (total.where(F.greatest("layout", "content") < LEAST_IMPORTANCE)
            .select("host", "branch"))


def _extract(batches):
    for whole in batches:
        for at in range(0, whole.num_rows, _PAGES_AT_ONCE):
            batch = whole.slice(at, _PAGES_AT_ONCE)
            texts = [main_text(page or "", set(cut or ())) for page, cut in
                     zip(batch.column("html").to_pylist(), batch.column("cut").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text`` for ``page_id, url, html``.

    White space within a block is one space, blocks are joined by a line end, and character
    references are decoded. Null html, or a page without an article's text, gives an empty
    text. Pages with a null url form one site.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)),
                      F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.col("html").cast("string"), host.alias("host"))
    folder = RunFolder(pages.sparkSession, "page-text")
    cut = folder.keep(low_branches(pages.select("host", "html"), folder).groupBy("host")
                      .agg(F.collect_list("branch").alias("cut")), "cut")
    return (_add_lists(pages, cut, "cut")
            .select("page_id", "url", "html", "cut")
            .mapInArrow(_extract, "page_id long, url string, text string"))


def article_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
