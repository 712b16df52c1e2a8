"""Article text of web pages, from the container that the pages of a host agree on.

Each page scores its containers and votes for one, named by its path of tags
and classes with the numbers taken out.  The path with the most votes on a
host is then used for all its pages.  An article may well reach beyond it, so
text outside is left out only where it belongs to the host's template: in a
container beside the chosen one that says the same on most of its pages.
"""

from __future__ import annotations

import hashlib
import html
import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.llm import columns as cl
from fanpulse.sources import tables as tb

SPLITS = 32     # parts into which the pages of each host are dealt
ALIKE = 3       # different pages that must say the same in a container for it to be template

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe)\b.*?(?:</(?P=raw)\s*>|$)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>[^'\">]*(?:\"[^\"]*\"[^'\">]*|'[^']*'[^'\">]*)*)>"
    r"|<[/!?a-z][^>]*(?:>|$)", re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split())
# An element that ends when one of the same kind starts inside its parent.
SELF_CLOSING = frozenset("p li dt dd td th tr option".split())
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote hr dt dd td th tr tbody thead tfoot".split())
# Elements without text of their own; one that isn't closed ends at the next block.
CONTROLS = frozenset("svg select button".split())
FURNITURE = frozenset("nav header footer aside form dialog".split())
# A class, id or role names furniture if it is made of these words ...
FURNITURE_WORDS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    consent cookie cookies disqus footer header login menu modal nav navbar navigation newsletter notice popup
    promo related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget contentinfo complementary discussion masthead""".split())
# ... alone or with these, which say nothing about what an element holds.
PLAIN_WORDS = frozenset("""area articles bar block bottom box buttons container form global group inner item items
    left links list main page policy posts primary right secondary section site slot stories sub thread top
    unit wrap wrapper""".split())


BESIDE = pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64())]))


class Block(NamedTuple):
    path: tuple[str, ...]   # names of the containers around it, outermost first
    text: str
    links: int              # characters inside links


def names_furniture(name: str) -> bool:
    """Whether a class, id or role such as `site-header` says furniture; `article-header` and `has-sidebar` don't."""
    words = {w for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", name).lower()) if w}
    return bool(words & FURNITURE_WORDS) and words <= FURNITURE_WORDS | PLAIN_WORDS


def name_of(tag: str, attributes: str) -> tuple[str, bool]:
    """`tag.class` with numbers taken out, and whether the element looks like furniture or is hidden."""
    found: dict[str, str] = {}
    for name, value in ATTRIBUTE.findall(attributes) if attributes else ():
        found.setdefault(name.lower(), value.strip("\"'"))
    classes = found.get("class", "").split()
    looks = tag in FURNITURE or "hidden" in found or tag not in ("html", "body", "main", "article") and any(
        map(names_furniture, [*classes, found.get("id", ""), found.get("role", "")]))
    return ".".join([tag, *sorted(re.sub(r"\d+", "#", c) for c in classes)]), looks


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page outside menus, forms, notices and the like, in page order.

    Such furniture is told by its tag or name, but never an element that the
    article itself stands in (see `wrappers`).  Tags may be unclosed, wrongly
    nested or cut off at the end of the page.
    """
    blocks: list[tuple[Block, tuple[int, ...]]] = []
    stack: list[tuple[str, str, tuple[int, ...]]] = []     # tag, name, numbers of the furniture around
    headed: set[tuple[int, ...]] = set()                   # furniture around each main heading
    parts: list[str] = []
    links = link_from = at = size = pieces = 0
    in_link = False
    control = ""

    def flush() -> None:
        nonlocal links, link_from, size
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                path = tuple(name for tag, name, _ in stack if tag not in PARAGRAPHS)
                blocks.append((Block(path, text, links + (size - link_from) * in_link), stack[-1][2] if stack else ()))
            parts.clear()
        links = link_from = size = 0

    def keep(text: str) -> None:
        nonlocal size
        if text and not control:
            parts.append(text)
            size += len(text)

    for m in TOKEN.finditer(page):
        keep(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        if tag in CONTROLS:
            control = "" if m["end"] or m["attributes"].endswith("/") else tag
        elif tag == "a":
            if in_link:
                links += size - link_from
            in_link, link_from = not m["end"], size
        elif tag == "br":
            keep(" ")
        elif tag in BLOCKS:
            control = ""
            flush()
            in_link = False
            if m["end"]:
                if any(t == tag for t, _, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
                continue
            if tag in SELF_CLOSING and stack and stack[-1][0] == tag:
                stack.pop()
            if tag != "hr":
                name, looks = name_of(tag, m["attributes"])
                if tag == "header" and any(t in ("article", "main") for t, _, _ in stack):
                    looks = False
                around = stack[-1][2] if stack else ()
                if tag in ("h1", "main"):
                    headed.add(around)
                pieces += looks
                stack.append((tag, name, (*around, pieces) if looks else around))
    keep(page[at:])
    flush()
    kept = wrappers(blocks, headed)
    return [b for b, around in blocks if kept.issuperset(around)]


def wrappers(blocks: list[tuple[Block, tuple[int, ...]]], headed: set[tuple[int, ...]]) -> set[int]:
    """The elements that look like furniture, but hold the article.

    Text belongs to the innermost such element around it.  The one with most text is no furniture if the main heading
    stands in it too, or if there is next to nothing, and no main heading, outside all of them.
    """
    held: dict[tuple[int, ...], int] = {(): 0}
    for block, around in blocks:
        held[around] = held.get(around, 0) + len(block.text)
    most = max(held, key=held.__getitem__)
    return set(most) if most in headed or () not in headed and held[most] > 10 * held[()] else set()


def best_container(blocks: list[Block], share: float = 0.6) -> str | None:
    """The path of the innermost container that holds most of the page's unlinked text.

    Its names are joined by spaces, which none of them can hold.  Inside an `article` or `main` element, it is that element.
    """
    score: dict[tuple[str, ...], int] = {}
    for path, text, links in blocks:
        for depth in range(len(path) + 1):
            score[path[:depth]] = score.get(path[:depth], 0) + max(0, len(text) - 2 * links)
    total = score.get((), 0)
    good = [path for path, n in score.items() if n and n >= share * total]
    if not good:
        return None
    best = max(good, key=lambda p: (len(p), score[p], p))
    whole = next((i + 1 for i, name in enumerate(best) if name.split(".")[0] in ("article", "main")), len(best))
    return " ".join(best[:whole])


def belongs(path: tuple[str, ...], container: tuple[str, ...]) -> bool:
    """Whether a block lies inside the container, or directly in one around it."""
    return all(a == b for a, b in zip(path, container))


def digest(texts: list[str]) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(texts).encode(), digest_size=8).digest(), "big", signed=True)


def page_vote(page: str) -> dict:
    """The page's best container, a hash of its text, and a hash for each container beside it."""
    blocks = page_blocks(page)
    path = best_container(blocks)
    if path is None:
        return {"path": None, "main": None, "beside": []}
    best = tuple(path.split())
    beside: dict[tuple[str, ...], list[str]] = {}
    for b in blocks:
        if not belongs(b.path, best):
            beside.setdefault(b.path, []).append(b.text)
    main = digest([b.text for b in blocks if belongs(b.path, best)]) if beside else None
    return {"path": path, "main": main, "beside": [{"path": " ".join(p), "text": digest(t)} for p, t in beside.items()]}


def article_text(blocks: list[Block], path: str | None, template: list[str] | None) -> str:
    """All blocks but those in the host's template containers, unless nothing else is there."""
    if template:
        names = tuple(path.split())
        left_out = {tuple(t.split()) for t in template}
        blocks = [b for b in blocks if b.path not in left_out or names and belongs(b.path, names)] or blocks
    return "\n".join(b.text for b in blocks)


def extract_text(pages: DataFrame, page: str = "html", url: str = "url",
                 keep: list[str] | None = None) -> DataFrame:
    """`row` (the kept columns), `text` and the host's `path` for each page.

    A null or empty page, or one without article text, gives an empty text.
    A page whose address names no host stands for itself.  Repeated rows count
    as so many votes, but pages with the same main text don't show a template.
    """
    host = F.nullif(F.lower(F.regexp_extract(cl.column(url), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    sited = pages.select(F.struct(*[cl.column(c) for c in keep or pages.columns]).alias("row"),
                         cl.column(page).alias("html"), host.alias("host"))

    def vote(htmls: pa.Array) -> list:
        votes = [page_vote(h) if h else {"path": None, "main": None, "beside": []} for h in htmls.to_pylist()]
        return [pa.array([v["path"] for v in votes], pa.string()), pa.array([v["main"] for v in votes], pa.int64()),
                pa.array([v["beside"] for v in votes], BESIDE)]

    votes = cl.stored(cl.map_texts(
        sited.where("host IS NOT NULL"), "html", ["host"],
        "path string, main bigint, beside array<struct<path:string,text:bigint>>", vote)
        .where("path IS NOT NULL").select("row.host", "path", "main", "beside"), "page-votes")
    templates = (votes.select("host", "main", F.explode("beside").alias("b")).select("host", "main", "b.path", "b.text").distinct()
                 .groupBy("host", "path", "text").count()
                 .groupBy("host", "path").agg(F.max("count").alias("alike"), F.sum("count").alias("all"))
                 .where((F.col("alike") >= ALIKE) & (2 * F.col("alike") > F.col("all")))
                 .groupBy("host").agg(F.collect_list("path").alias("template")))
    winners = (votes.groupBy("host", "path").count()
               .groupBy("host").agg(F.max_by("path", F.struct("count", "path")).alias("path"))
               .join(templates, "host", "left")
               .withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1)))))
    # A host may own a third of all pages: its pages go to SPLITS places, and its path to each.
    dealt = sited.withColumn("split", F.pmod(F.hash("html"), F.lit(SPLITS)))
    joined = dealt.join(winners, ["host", "split"], "left")

    def extract(htmls: pa.Array, paths: pa.Array, templates: pa.Array) -> list:
        return [pa.array([article_text(page_blocks(h), p, t) if h else "" for h, p, t in zip(
            htmls.to_pylist(), paths.to_pylist(), templates.to_pylist())], pa.string()), paths]

    return (cl.map_texts(joined, "html", ["row"], "text string, path string", extract, also=["path", "template"])
            .select("row.row", "text", "path"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Article text of every page and its number of characters."""
    found = extract_text(tb.read_table(spark, base, "pages"), keep=["page_id", "url"])
    return found.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))
