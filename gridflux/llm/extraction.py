"""Main text of web pages, by the template that pages of one host share.

Every tag gets a role: its name with class, id and role attributes, a closing tag that of the tag it
closes. Roles that occur equally often on every page of the host form an equivalence class. A class is
valid if it holds an opening role together with its closing role; classes nest into the regions of the
host's template, while stray and unclosed markup ends up in no valid class and is ignored. Text belongs
to the template too: a block that comes back in the same kind of region on most pages of the host is a
menu, a notice or a label, whatever its markup is called. What the template leaves open are the slots
whose text varies, and these are kept. Names of tags and classes help where pages are few or where menus
and adverts change from page to page, and tell the article region from the rest.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflux.llm.corpus import table
from gridflux.operators.joins import bounded_broadcast

#: Pages of a host that share one deduced template; larger hosts are split at random.
PAGES_PER_TEMPLATE = 400
#: Text is part of the template if it is on this many different pages and on more than half of them.
#: Copied articles and common quotations stay below that.
TEMPLATE_PAGES = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?\]\]>"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select)\b.*?(?:</\1\s*>|$)"
    r"|<[/!?]?[a-zA-Z](?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*>?|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
_TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)(.*?)(/?)>?$", re.DOTALL)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NUMBER = re.compile(r"\d+")
_VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "wbr",
}
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
    "sup", "time", "tt", "u", "var", "wbr",
}
#: Blocks that hold one piece of text; the region around them says whether it belongs to the template.
_PIECES = {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "caption", "figcaption",
    "blockquote", "pre", "label", "summary",
}
#: Regions that are never main text, by tag and by words in class, id or role.
_ASIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "button", "dialog", "menu"}
_ASIDE_WORDS = re.compile(
    r"(?:^|[^a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|"
    r"footer|sidebar|side|widget|cookie\w*|consent|notices?|alert|popup|modal|newsletter|subscribe|"
    r"comments?|replies|respond|discussion|share|social|related|recommend\w*|form|search|login)"
    r"(?:[^a-z]|$)"
)
#: Words that say what a page has or lacks, not what a region is: has-sidebar, no-ads, comments-open.
_STATE = re.compile(r"(?<![^\s#])(?:(?:has|no|with|without|hide|show)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled))")
_TALK = re.compile(r"(?:^|[^a-z])(?:comments?|replies|respond)(?:[^a-z]|$)")
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_MAIN = re.compile(
    r"^(?:article|main)(?:\s|$)|[\s#](?:[\w-]+[-_])?(?:article|main)"
    r"(?:[-_]*(?:body|content|text|wrapper|container|column|area|inner|0))*(?:\s|$)"
)


class _Region(NamedTuple):
    """A region of a page: its opening tag, where it ends, its role and the length of its text."""

    start: int
    end: int
    role: str
    size: int


def _tokens(html: str) -> list[tuple[str, str, str]]:
    """(kind, role, text) of a page: kind is open, close, single or text."""
    found, opened = [], []
    for token in _TOKEN.finditer(html):
        text = token[0]
        if token[1] or text.startswith(("<!", "<?")):
            continue
        tag = _TAG.match(text) if text[0] == "<" and len(text) > 1 else None
        if not tag:
            found.append(("text", "", text))
            continue
        name = tag[2].lower()
        if tag[1]:
            # the innermost open tag of that name; a closing tag without one plays its own role
            at = next((i for i in range(len(opened) - 1, -1, -1) if opened[i][0] == name), None)
            role = name if at is None else opened.pop(at)[1]
            found.append(("close", role, name))
            continue
        values = (
            ("#" if a[1].lower() == "id" else "") + (a[2] or a[3] or a[4] or "").strip()
            for a in _ATTRIBUTE.finditer(tag[3])
        )
        # numbers in names count pages and posts, not kinds of regions
        role = " ".join([name, *(_NUMBER.sub("0", value) for value in values)]).lower().strip()
        if name in _VOID or tag[4]:
            found.append(("single", role, name))
        else:
            opened.append((name, role))
            found.append(("open", role, name))
    return found


def _template(pages: list[list[tuple[str, str, str]]]) -> tuple[set[str], set[str]]:
    """Roles whose opening and closing tags have equal occurrence vectors over the pages, and the roles
    that are too rare to be a part of the template."""
    vectors: dict[tuple[str, str], dict[int, int]] = defaultdict(dict)
    for number, tokens in enumerate(pages):
        counts = Counter((kind, role) for kind, role, _ in tokens if kind in ("open", "close"))
        for token, count in counts.items():
            vectors[token][number] = count
    classes: dict[frozenset, set[tuple[str, str]]] = defaultdict(set)
    for token, vector in vectors.items():
        classes[frozenset(vector.items())].add(token)
    paired = {
        role
        for members in classes.values()
        for kind, role in members
        if kind == "open" and ("close", role) in members
    }
    few = sum(map(bool, pages)) < TEMPLATE_PAGES
    return paired, set() if few else {role for (_, role), vector in vectors.items() if len(vector) == 1}


@lru_cache(1 << 16)
def _is_main(role: str) -> bool:
    name = role.partition(" ")[0]
    return name not in _HEADINGS and name not in _INLINE and bool(_MAIN.search(role))


@lru_cache(1 << 16)
def _named_aside(role: str) -> bool:
    """Whether class, id or role name a menu, an advert or the like."""
    name, _, words = role.partition(" ")
    if not words or name in _HEADINGS or name in ("html", "body"):
        return False
    words = _STATE.sub("", words)
    if (name == "section" or "section" in words.split()) and not _TALK.search(words):
        words = re.sub(r"#\S*", "", words)  # the id of a section repeats its heading
    return bool(_ASIDE_WORDS.search(words))


@lru_cache(1 << 16)
def _is_talk(role: str) -> bool:
    return _named_aside(role) and bool(_TALK.search(_STATE.sub("", role)))


def _regions(tokens: list[tuple[str, str, str]], template: set[str]) -> tuple[list[_Region], int]:
    """Regions of a page and the length of its text, both without that of menus, comments and the like."""
    found: list[_Region] = []
    opened: list[tuple[int, str, int, bool]] = []
    size = hidden = 0
    for at, (kind, role, text) in enumerate(tokens):
        if kind == "text":
            size += 0 if hidden else len(text.strip())
        elif kind == "open":
            tagged = text in _ASIDE_TAGS
            # aside regions that are left open on this page still count as regions
            if role in template or tagged or _named_aside(role) or _is_main(role):
                hides = tagged and text != "form" or _is_talk(role)
                opened.append((at, role, size, hides))
                hidden += hides
        elif kind == "close" and any(role == other for _, other, _, _ in opened):
            while True:
                start, left, before, hides = opened.pop()
                hidden -= hides
                found.append(_Region(start, at, left, size - before))
                if left == role:
                    break
    found += (_Region(start, len(tokens), role, size - before) for start, role, before, _ in opened)
    return found, size


def _asides(regions: list[_Region], size: int, rare: set[str]) -> set[int]:
    """Opening tags of the regions that are no main text. A region that holds the article never is one."""
    article = max((r for r in regions if _is_main(r.role)), key=lambda r: r.size, default=None)
    if article and 2 * article.size < size:
        article = None  # a teaser
    asides = set()
    for region in regions:
        name = region.role.partition(" ")[0]
        if name == "head":
            asides.add(region.start)
        elif article and region.start <= article.start and region.end >= article.end:
            continue
        elif name in _ASIDE_TAGS and name != "form":
            # the header of an article has its title
            if not (name == "header" and article and article.start < region.start < article.end):
                asides.add(region.start)
        elif name == "form" or _named_aside(region.role) and region.role not in rare:
            # what has nearly all of the text holds the article, whatever its name
            if 4 * region.size <= 3 * (article.size if article else size) or not region.size:
                asides.add(region.start)
    return asides


def _slots(
    tokens: list[tuple[str, str, str]], template: set[str], rare: set[str]
) -> Iterator[tuple[bool, str, str, int]]:
    """Blocks of text outside aside regions: whether in the article region, role of the block, text, and
    where the region around it starts."""
    regions, size = _regions(tokens, template)
    aside = _asides(regions, size, rare)
    starts = {region.start: region for region in regions}
    opened: list[_Region] = []
    asides = mains = 0
    block: list[str] = []
    kept = main = False

    for at, (kind, _, text) in enumerate([*tokens, ("single", "hr", "hr")]):
        if kind == "text":
            if not asides:
                block.append(text)
                kept, main = True, bool(mains)
            continue
        if text not in _INLINE:
            if kept and (joined := " ".join(unescape("".join(block)).split())):
                names = [(r.role.partition(" ")[0], r) for r in reversed(opened)]
                role = next((r.role for name, r in names if name not in _INLINE), "")
                around = next((r.start for name, r in names if name not in _INLINE | _PIECES), -1)
                yield main, role, joined, around
            block, kept = [], False
        elif text in ("br", "wbr"):
            block.append(" " if text == "br" else "")
        while opened and opened[-1].end <= at:
            left = opened.pop()
            asides -= left.start in aside
            mains -= _is_main(left.role)
        if at in starts:
            opened.append(starts[at])
            asides += at in aside
            mains += _is_main(starts[at].role)


def _varying(pages: list[list[tuple[bool, str, str, int]]]) -> Iterator[list[tuple[bool, str]]]:
    """The slots of each page without regions that the template repeats; equal pages count as one.

    A region goes only if all of its text comes back on other pages: a heading or byline that many
    articles share stays with its article. In the article region everything stays.
    """
    different = {tuple((role, text) for _, role, text, _ in slots) for slots in pages if slots}
    least = max(TEMPLATE_PAGES, len(different) // 2 + 1)
    by_role: Counter = Counter()
    by_tag: Counter = Counter()
    for page in different:
        blocks = set(page)
        by_role.update(blocks)
        by_tag.update({(role.partition(" ")[0], text) for role, text in blocks})
    for slots in pages:
        fixed = set()
        # the entry of a menu that leads to its own page may be marked: of the blocks with that text, the
        # one in the most common kind of region then stands for the usual one
        marked: dict[tuple[str, str], tuple[str, str]] = {}
        for block in {(role, text) for _, role, text, _ in slots}:
            tag = (block[0].partition(" ")[0], block[1])
            if by_role[block] >= least:
                fixed.add(block)
            if by_tag[tag] >= least:
                marked[tag] = max(marked.get(tag, block), block, key=lambda b: (by_role[b], b))
        fixed.update(marked.values())
        own = {around for _, role, text, around in slots if (role, text) not in fixed}
        yield [(main, text) for main, _, text, around in slots if main or around in own]


def main_texts(pages: list[str | None]) -> list[str]:
    """Main text of each of some pages of one host, blocks joined by an empty line."""
    tokens = [_tokens(html or "") for html in pages]
    template, rare = _template(tokens)
    texts = []
    for slots in _varying([list(_slots(own, template, rare)) for own in tokens]):
        inside = [text for main, text in slots if main]
        texts.append("\n\n".join(inside or [text for _, text in slots]))
    return texts


def extract_texts(pages: DataFrame, per_template: int = PAGES_PER_TEMPLATE) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    A null or empty page has an empty text, and so has one without text of its own outside menus and
    the like.
    Pages without an article region give all text outside such regions. Pages with a null or odd url
    form a host of their own; repeated rows stay; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[\w+.-]+://([^/?#]+)", 1))
    hosted = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host.alias("host"))
    large = (
        hosted.groupBy("host").count().where(F.col("count") > per_template)
        .select("host", F.ceil(F.col("count") / per_template).alias("parts"))
    )
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1)))

    def extract(group: pd.DataFrame) -> pd.DataFrame:
        texts = main_texts(group["html"].tolist())
        return group[["page_id", "url"]].assign(text=texts, n_chars=list(map(len, texts)))

    return (
        # broadcast, so that pages move only once, by host and part: no task gets all pages of a large host
        hosted.join(bounded_broadcast(large), "host", "left")
        .select("page_id", "url", "html", "host", part.alias("part"))
        .groupBy("host", "part")
        .applyInPandas(extract, "page_id long, url string, text string, n_chars long")
    )


def page_texts(spark: SparkSession, data_root: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_texts(table(spark, data_root, "pages"))
