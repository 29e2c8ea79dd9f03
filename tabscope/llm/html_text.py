"""Main text of web pages by consensus paths per host.

Pages of one host tend to share a template. Each page scores its containers by
the text they hold and votes for the generalised path (tags and classes, digits
masked) of the best one. The path with most votes on a host is then used to
extract all of its pages; a page without it uses its own best container.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscope.llm.url_rules import split_url

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>? | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*'|["'])*+)>?
      | (?P<text>[^<]+|<)""", re.S | re.X)
_ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose text belongs to one block together with what surrounds it are all but these.
BLOCKS = set("""address article aside blockquote body br caption center dd details div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol option p pre section summary table tbody
    td tfoot th thead title tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
#: Elements that never hold main text, and those whose content isn't markup.
SKIPPED = set("""aside button canvas datalist dialog footer form head header iframe label menu nav noscript object
    select svg template""".split())
RAW = {"script", "style", "textarea", "title"}
SKIPPED_ROLES = {"alert", "banner", "complementary", "contentinfo", "dialog", "menu", "navigation", "search"}
#: Parts of a class or id that mark what isn't main text.
SKIPPED_NAMES = re.compile(
    r"""(?:^|[-_\s])(?:ad|ads|adsense|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|cookiebar|disqus|footer
    |gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|notification|popup|promo|promoted
    |promotion|recommended|related|replies|respond|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|toolbar
    |widget)(?:[-_\s]|\d*$|\d*[-_\s])""", re.I | re.X)
#: Names that tell how the rest of the page is laid out, such as has-sidebar.
LAYOUT_NAMES = re.compile(r"(?:^|[-_])(?:has|with|without|no)[-_]", re.I)
#: Readers' comments often outweigh the article, so their length says nothing.
DISCUSSION_NAMES = re.compile(r"comment|disqus|replies|respond", re.I)


class _Element:
    __slots__ = ("tag", "path", "skip", "parent", "score", "wrapper", "size", "linked", "titled")

    def __init__(self, tag: str, path: str, skip: bool, parent: _Element | None, wrapper: bool = False):
        self.tag, self.path, self.skip, self.parent, self.score = tag, path, skip, parent, 0.0
        self.wrapper = wrapper  # looks like one to skip, unless the article turns out to be inside
        self.size = self.linked = 0  # characters of text, and of those in links
        self.titled = False  # holds an article, main or h1 element


def _line(element: _Element | None):
    """The element and all that enclose it, from the inside."""
    while element:
        yield element
        element = element.parent


def _unwrap(blocks: list[tuple[_Element, str]], root: _Element) -> list[tuple[_Element, str]]:
    """The blocks without those in wrappers, but for wrappers that enclose the article."""
    wrappers = {id(e): e for home, _ in blocks for e in _line(home) if e.wrapper}
    if not wrappers:
        return blocks
    free = sum(len(text) for home, text in blocks if not any(e.wrapper for e in _line(home)))
    for e in wrappers.values():
        if e.size > free and (e.tag == "form" or not free or e.titled and not root.titled):
            e.wrapper = False
    return [(home, text) for home, text in blocks if not any(e.wrapper for e in _line(home))]


def parse_blocks(html: str) -> list[tuple[_Element, str]]:
    """The page's blocks outside skipped elements: innermost container and cleaned text."""
    root = _Element("", "", False, None)
    stack, blocks, text, at, linked = [root], [], [], 0, 0

    def close_block() -> None:
        nonlocal linked
        if text and (clean := " ".join(unescape("".join(text)).split())):
            home = stack[-1]
            while home.parent and home.tag not in CONTAINERS and not home.wrapper:
                home = home.parent
            blocks.append((home, clean))
            for e in _line(home):
                e.size += len(clean)
                e.linked += min(linked, len(clean))
        text.clear()
        linked = 0

    while found := _TOKEN.match(html, at):
        at = found.end()
        if (piece := found["text"]) is not None:
            if not stack[-1].skip:
                text.append(piece)
                linked += len(piece) if any(e.tag == "a" for e in stack[-3:]) else 0
            continue
        if found["tag"] is None:
            continue
        tag = found["tag"].lower()
        if tag in BLOCKS or tag in SKIPPED:
            close_block()
        if found["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            at = end.start() if end else len(html)
            continue
        if tag in VOID or found["attributes"].endswith("/") and tag not in BLOCKS:
            continue
        if tag in ("p", "li", "td", "tr", "dt", "dd") and stack[-1].tag == tag:
            stack.pop()
        given = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(found["attributes"])}
        names = given.get("class", "")
        marks = [] if tag in ("html", "body", "main") else [
            x for x in (*names.split(), given.get("id", "")) if SKIPPED_NAMES.search(x) and not LAYOUT_NAMES.search(x)]
        skip = (stack[-1].skip or tag in SKIPPED and tag != "form" or given.get("role", "").lower() in SKIPPED_ROLES
                or bool(marks) and tag not in BLOCKS or any(DISCUSSION_NAMES.search(x) for x in marks))
        wrapper = not skip and (tag == "form" or bool(marks))
        if tag in ("article", "main", "h1") and not skip and not wrapper:
            wrapped = False  # outside a wrapper, only further wrappers count as titled by it
            for e in _line(stack[-1]):
                e.titled |= e.wrapper or not wrapped
                wrapped |= e.wrapper
        label = ".".join([tag, *sorted(set(re.sub(r"\d+", "#", names).split()))])
        stack.append(_Element(tag, f"{stack[-1].path}>{label}" if tag in CONTAINERS else stack[-1].path, skip, stack[-1],
                              wrapper))
    close_block()
    return _unwrap(blocks, root)


def best_container(blocks: list[tuple[_Element, str]]) -> tuple[str, float]:
    """Path and score of the article: the container with the most text, near ones counting more, and what belongs to it."""
    best, most, inner = "", 0.0, None
    for home, text in blocks:
        share = float(len(text))
        while home:
            home.score += share
            if home.score > most or home.score == most and len(home.path) < len(best):
                best, most, inner = home.path, home.score, home
            if home.tag in ("article", "main"):
                break
            home, share = home.parent, share / 2 if home.tag in CONTAINERS else share
            if home and home.tag in ("article", "main"):
                share = share * 2
    return _widen(inner, blocks).path if inner else best, most


def _widen(inner: _Element, blocks: list[tuple[_Element, str]]) -> _Element:
    """The enclosing article or main element, or else the outermost container whose further text is prose, not links.

    The body also holds what surrounds an article, so it must add a title or much text.
    """
    sizes: dict[int, int] = {}
    for home, text in blocks:
        for e in _line(home):
            sizes[id(e)] = sizes.get(id(e), 0) + len(text)
    for e in _line(inner):
        if e.tag in ("article", "main"):
            return e
    best = inner
    for e in _line(inner.parent):
        if e.tag not in CONTAINERS:
            continue
        more = sizes[id(e)] - sizes[id(best)]
        if 2 * (e.linked - best.linked) > more > 0:
            break
        if e.tag == "body" and not (e.titled and not best.titled or 3 * more > sizes[id(best)]):
            break
        if more:
            best = e
    return best


def extract_text(html: str, path: str | None) -> str:
    """The text of all containers with the path, or of the page's best container if none has it."""
    blocks = parse_blocks(html)
    inside = lambda p: [t for home, t in blocks if home.path == p or home.path.startswith(p + ">")]
    chosen = inside(path) if path else []
    return " ".join(chosen or inside(best_container(blocks)[0]))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """Per page: id, url and ``text``, its main text without menus, adverts, comments and the like.

    Character references are decoded, white space within a block becomes one space,
    and blocks are joined by one space. Null, empty and textless pages give an empty
    text. Pages without a host vote together. Repeated pages are extracted each.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def vote(batches):
        for batch in batches:
            best = [best_container(parse_blocks(h or "")) for h in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "host": [split_url(u)[0] for u in batch.column(0).to_pylist()],
                "path": [p for p, _ in best], "score": [s for _, s in best]})

    def extract(batches):
        for batch in batches:
            texts = [extract_text(h or "", p) for h, p in
                     zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["id", "url", "text"])

    votes = (rows.select("url", "html").mapInArrow(vote, "host string, path string, score double").where("path <> ''")
             .groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("score").alias("score")))
    winners = votes.groupBy("host").agg(F.max_by("path", F.struct("votes", "score", "path")).alias("path")).checkpoint()
    host = F.translate(F.regexp_extract("url", "://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    kind = pages.schema[id_col].dataType.simpleString()
    return (rows.withColumn("host", F.coalesce(host, F.lit(""))).join(winners, "host", "left")
            .select("id", "url", "html", "path").mapInArrow(extract, f"id {kind}, url string, text string")
            .toDF(id_col, url_col, "text"))


def extract_page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = extract_main_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
