"""Main text of web pages, by deducing each site's template.

Every page is read as a sequence of markup tokens, named by their place in the page.
Tokens with the same number of occurrences on every page of a host share an occurrence
vector and form an equivalence class; the words of a text that never changes count as
tokens of its element. Classes with enough tokens, on enough pages, in the same order
everywhere make up the template, nested as they stand in the page. All other tokens
belong to the slot around them. A slot is page furniture
if its markup says so, if it is mostly links, or if its text hardly changes over the
pages that hold it. What the remaining slots hold is extracted, from the article alone
where pages have a single one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Container, Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from stratus.sources.storage import saved

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|iframe|template|noscript|select|button|textarea)\b[^<>]*/>"
    r"|<(script|style|noscript|template|textarea|svg|iframe|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>"
    r"|</?[a-z!?][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
#: What may begin a tag; one that never ends is no text.
TAG_START = re.compile("<[a-z/!?]", re.IGNORECASE)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base col embed hr input link meta param source track".split())
#: Elements that end an open one of the same group beside them.
SIBLINGS = {**dict.fromkeys(("dt", "dd"), ("dt", "dd")), **dict.fromkeys(("td", "th"), ("td", "th")),
            "li": ("li",), "tr": ("tr", "td", "th"), "option": ("option",)}
FURNITURE_TAGS = frozenset("head nav aside footer form dialog menu".split())
#: Words in a class, id or role that mark furniture anywhere, and outside an article only.
FURNITURE_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer menu modal nav navbar navigation newsletter notice popup promo "
    "related replies search share sharing sidebar social sponsor sponsored subscribe widget".split()
)
HEADER = frozenset(("header", "masthead"))
#: Words that only say where or what kind of box an element is. An id that says more, such as
#: "related-work", names what the text is about.
LAYOUT_WORDS = frozenset(
    "area aside bar block bottom box container content div global inner left list main outer page panel primary "
    "right secondary section site sticky top widget wrap wrapper".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ATTRIBUTE = re.compile(r"([^\s\"'<>/=]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?")
#: A slot is mostly links from this share of its text on, and constant if it has at most this
#: share of distinct texts per different page that holds it, or a single text on several.
LINKED, CONSTANT = 0.6, 0.2
#: Classes on a smaller share of a host's pages, on fewer pages (if the host has more) or of
#: fewer tokens are not part of its template.
SUPPORT, PAGES, TOKENS = 0.02, 2, 3
#: Elements nested deeper share their ancestor's name.
DEPTH = 64


@lru_cache(1 << 14)
def element(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """An element's name in paths, and whether it is furniture, a header or an article."""
    found: dict[str, str] = {}
    for attribute in ATTRIBUTE.finditer(attributes):
        found.setdefault(attribute[1].lower(), (attribute[2] or "").lower())
    values = " ".join(found.get(name, "") for name in ("class", "id", "role", "itemprop"))
    words = set() if tag in ("html", "body") else set(re.findall("[a-z]+", values))
    about = set(re.findall("[a-z]+", found.get("id", "")))
    if tag in HEADINGS or about - FURNITURE_WORDS - HEADER - LAYOUT_WORDS:
        named = set(re.findall("[a-z]+", f"{found.get('class', '')} {found.get('role', '')}"))
    else:
        named = words
    furniture = tag in FURNITURE_TAGS or bool(words and named & FURNITURE_WORDS) or "hidden" in found
    article = tag in ("article", "main") or "articlebody" in words or "main" in words
    names = sorted(set(re.findall("[a-z][a-z0-9]*", values))) if words else []
    return ".".join([tag, *names]), furniture, tag == "header" or bool(words & HEADER), article


class Place(NamedTuple):
    tag: str
    path: str
    furniture: bool
    article: str  # path of the outermost article around it, if any


def read(html: str) -> Iterator[tuple[Place, str | None, bool]]:
    """A page's tokens in order as ``(place, text, linked)``. An element that begins has no
    text; an empty text ends a block."""
    unfinished = TAG_START.search(html, html.rfind(">") + 1)
    html = html[: unfinished.start()] if unfinished else html
    stack = [Place("", "", False, "")]
    at, linked = 0, False
    for markup in MARKUP.finditer(html):
        if markup.start() > at:
            yield stack[-1], html[at : markup.start()], linked
        at = markup.end()
        tag = (markup[3] or "").lower()
        if tag in INLINE:
            linked = not markup[2] if tag == "a" else linked
            if tag == "br":
                yield stack[-1], " ", linked
        elif tag:
            linked = False
            if markup[2]:
                opened = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), len(stack))
                del stack[opened:]
            elif tag not in VOID:
                while stack[-1].tag in ("p", *SIBLINGS.get(tag, ())):
                    stack.pop()
                name, furniture, header, article = element(tag, markup[4])
                above = stack[-1]
                path = f"{above.path}/{name}" if len(stack) < DEPTH else above.path
                furniture = above.furniture or furniture or (header and not above.article)
                stack.append(Place(tag, path, furniture, above.article or (path if article else "")))
                yield stack[-1], None, False
            yield stack[-1], "", False
    if at < len(html):
        yield stack[-1], html[at:], linked


def page_tokens(html: str) -> Iterator[tuple[str, int, int, int, int, int, int, str]]:
    """Per path of a page: its elements, characters and words of text, characters in links, a hash of the
    text, one of all the page's text that is not mostly links, by which copies of a page are
    known, and the article around it. Furniture by name needs no deduction and is left out."""
    elements: Counter = Counter({"": 1})
    texts, links, articles = defaultdict(list), Counter(), {}
    for place, text, linked in read(html):
        if place.furniture:
            continue
        articles[place.path] = place.article
        if text is None:
            elements[place.path] += 1
        elif text and not text.isspace():
            texts[place.path].append(text)
            links[place.path] += len(text) if linked else 0
    joined = {path: "".join(parts) for path, parts in texts.items()}
    own = "\0".join(text for path, text in joined.items() if links[path] <= LINKED * len(text))
    version = xxh64_intdigest(own.encode()) >> 1
    for path, count in elements.items():
        text = joined.get(path, "")
        digest = xxh64_intdigest(text.encode()) >> 1
        yield path, count, len(text), len(text.split()), links[path], digest, version, articles.get(path, "")


def token_ranks(html: str, classes: dict[str, int]) -> Iterator[tuple[str, int, int]]:
    """Least and greatest rank of each path of a page among the tokens of its class in
    ``classes``, counted anew after as many tokens as the class has paths on the page."""
    started = defaultdict(list)
    for place, text, _ in read(html):
        if text is None and not place.furniture and place.path in classes:
            started[classes[place.path]].append(place.path)
    for paths in started.values():
        ranks = defaultdict(set)
        size = len(set(paths))
        for i, path in enumerate(paths):
            ranks[path].add(i % size)
        for path, own in ranks.items():
            yield path, min(own), max(own)


def deduce_template(tokens: pd.DataFrame) -> pd.DataFrame:
    """A host's template from its tokens, ``ordered`` if they keep their rank in their class:
    the slots that are furniture, those inside them that are not, the elements whose own text
    is constant, and the articles."""
    size = tokens["tokens"].where(tokens["ordered"], 0).groupby(tokens["vector"]).transform("sum")
    frame = set(tokens["path"][tokens["ordered"] & (size >= TOKENS) & (tokens["path"] != "")])
    constant = (tokens["variety"] <= CONSTANT * tokens["versions"]) | tokens["repeated"]
    tokens = tokens.assign(
        slot=[slot_around(path, frame) for path in tokens["path"]], constant=constant | (tokens["chars"] == 0)
    )
    slots = tokens.groupby("slot").agg(chars=("chars", "sum"), linked=("linked", "sum"), article=("article", "max"))
    outside = (slots["article"] == "") & (slots["chars"] > 0) & (slots.index != "")
    furniture = set(slots.index[outside & (slots["linked"] > LINKED * slots["chars"])])
    kept = [path for path in frame - furniture if slot_around(path, furniture)]
    # A slot element's own constant text is template; other tokens go only if all of their slot is constant.
    same = tokens["constant"] & (
        (tokens["path"] == tokens["slot"]) | tokens.groupby("slot")["constant"].transform("all")
    )
    fixed = tokens["path"][same & (tokens["chars"] > 0) & (tokens["article"] == "") & (tokens["slot"] != "")]
    articles = set(tokens["path"][tokens["elements"] == tokens["pages"]]) & set(tokens["article"]) - {""}
    lists = {"furniture": furniture, "kept": kept, "fixed": fixed, "articles": articles}
    return pd.DataFrame({"host": tokens["host"].iloc[:1], **{name: [sorted(paths)] for name, paths in lists.items()}})


def slot_around(path: str, slots: Container[str]) -> str:
    """The innermost of ``slots`` that holds ``path``; empty if none does."""
    while path and path not in slots:
        path = path.rpartition("/")[0]
    return path


def main_text(html: str | None, furniture: list[str], kept: list[str], fixed: list[str], articles: list[str]) -> str:
    """The page's blocks outside furniture, joined by an empty line; only those in an article
    of the template if the page has text there. ``kept`` are slots inside furniture that
    are none themselves; of the elements in ``fixed`` only their own text goes."""
    fixed = frozenset(fixed)
    dropped = {**dict.fromkeys(furniture, True), **dict.fromkeys(kept, False)}
    blocks: list[tuple[bool, list[str]]] = [(False, [])]
    for place, text, _ in read(html or ""):
        if not text:
            blocks.append((False, []))
        elif not place.furniture and place.path not in fixed and not dropped.get(slot_around(place.path, dropped)):
            blocks[-1][1].append(text)
            blocks[-1] = (place.article in articles, blocks[-1][1])
    joined = [(inside, " ".join(unescape("".join(parts)).split())) for inside, parts in blocks if parts]
    article = [text for inside, text in joined if inside and text]
    return "\n\n".join(article or [text for _, text in joined if text])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)``, one row per row of ``pages`` (``page_id``, ``url``, ``html``).

    ``text`` is empty for a null or empty page. White space in a block, line breaks
    included, is one space. Pages without a url count as one host.
    """
    pages = pages.select("page_id", "url", "html")
    address = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z]+://([^/?#]*)", 1))
    pages = pages.withColumn("host", address)

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["host", "page", "path", "n", "chars", "words", "linked", "digest", "version", "article"]
        for batch in batches:
            named = zip(batch["host"], batch["page"], batch["html"])
            rows = [(host, page, *token) for host, page, html in named for token in page_tokens(html)]
            yield pd.DataFrame(rows, columns=columns)

    digest, version = (F.when(F.col("chars") > 0, F.col(c)) for c in ("digest", "version"))
    counted = (
        pages.where("html is not null")
        .select("host", F.xxhash64("page_id", "url").alias("page"), "html")
        .mapInPandas(
            tokens,
            "host string, page long, path string, n long, chars long, words long, linked long, digest long, "
            "version long, article string",
        )
        .groupBy("host", "path")
        .agg(
            F.count("*").alias("pages"),
            F.sum("n").alias("elements"),
            F.sum(F.xxhash64("page", "n").bitwiseAND(0x7FFFFFFF)).alias("vector"),
            F.sum("chars").alias("chars"),
            F.max("words").alias("words"),
            F.sum("linked").alias("linked"),
            (F.min(digest) == F.max(digest)).alias("single"),
            F.coalesce(
                (F.min(digest) == F.max(digest)) & (F.min(version) < F.max(version)), F.lit(False)
            ).alias("repeated"),
            F.approx_count_distinct(digest).alias("variety"),
            F.approx_count_distinct(version).alias("versions"),
            F.max("article").alias("article"),
        )
    )
    counted = saved(counted, "page-tokens")
    sizes = counted.where("path = ''").select("host", F.col("pages").alias("host_pages"))
    enough = F.greatest(SUPPORT * F.col("host_pages"), F.least(F.lit(PAGES), "host_pages"))
    fixed = F.when(F.col("single"), F.col("words")).otherwise(0)
    counted = counted.join(sizes, "host").where(F.col("pages") >= enough).withColumn("tokens", 1 + fixed)
    classes = saved(
        counted.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("path", "vector"))).alias("classes")),
        "page-classes",
    )

    def ranks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            named = zip(batch["host"], batch["html"], batch["classes"])
            rows = [(host, *rank) for host, html, classes in named for rank in token_ranks(html, dict(classes))]
            yield pd.DataFrame(rows, columns=["host", "path", "low", "high"])

    ranked = (
        pages.where("html is not null")
        .select("host", "html")
        .join(classes, "host")
        .mapInPandas(ranks, "host string, path string, low int, high int")
        .groupBy("host", "path")
        .agg((F.min("low") == F.max("high")).alias("ordered"))
    )
    templates = saved(
        counted.join(ranked, ["host", "path"], "left")
        .withColumn("ordered", F.coalesce("ordered", F.col("path") == ""))
        .groupBy("host")
        .applyInPandas(
            deduce_template,
            "host string, furniture array<string>, kept array<string>, fixed array<string>, articles array<string>",
        ),
        "page-templates",
    )

    @F.pandas_udf("string")
    def extracted(html: pd.Series, *template: pd.Series) -> pd.Series:
        return pd.Series([main_text(*row) for row in zip(html, *template)], dtype=object)

    none = F.array().cast("array<string>")
    slots = [F.coalesce(c, none) for c in ("furniture", "kept", "fixed", "articles")]
    return pages.join(templates, "host", "left").select("page_id", "url", extracted("html", *slots).alias("text"))
