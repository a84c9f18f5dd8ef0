"""Main text of web pages by wrappers inferred from pages of the same host.

A page is a stream of tags and text slots. A wrapper is an expression without unions over
such streams: elements in a row, each perhaps optional or repeated, around text slots. The
first page of a host is its own wrapper; aligning it with the next turns elements that one
side lacks into optional ones and neighbours of a kind into a repeated one. Wrappers
are aligned with wrappers in the same way, so a host of any size is folded in two steps:
distinct page forms in many small groups, then the groups' wrappers.

From a host's wrapper follows where its article stands: the ``article`` or ``main`` element,
else the element that holds most of the text outside menus, forms and the like.

A wrapper also keeps digests of the texts in each kind of element. Texts that differ between
pages are slots; a text that all pages with such an element share, three different ones or more,
is part of the template and left out. Headings, list items, cells and quotations are never
template: articles share them too. Nor are half of a page's blocks or more, for then its
article is a revised copy.

Odd input: a null or empty page has an empty text; so does one without a body text. A null
url is a host of its own. Repeated rows are extracted each by itself. Unclosed tags end
where their parent ends, or at the next block. Extra columns are ignored. An empty table
gives no rows.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Collection, Iterable, Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.session import new_run_dir

GROUPS = 64
LEAST_PAGES = 3
#: Up to this size the hosts' articles are sent to every task, and pages stay where they are.
MOST_SENT_BYTES = 32 << 20
_SHARED_TAGS = frozenset("h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption blockquote pre".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)|<[!?][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var".split())
_CLOSES_ITSELF = {"li": {"ul", "ol", "menu"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "dt": {"dl"}, "dd": {"dl"}, "option": set()}
_ASIDE_TAGS = frozenset("nav header footer aside form button dialog".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|menu|nav\w*|breadcrumbs?|footer|sidebar"
    r"|aside|widget|share|social|comments?|respond|replies|newsletter|subscribe)(?:$|[\s_-])"
    # These words also name parts of articles, so they count alone or beside a word of the page's frame.
    r"|(?<!\S)(?:(?:(?:site|page|main|top|global)[_-])?header|related(?:[_-](?:posts?|articles?|links?|stories|content|items?|pages?|news))?"
    r"|(?:login|search)(?:[_-](?:form|box|bar|panel|link|button))?)(?!\S)",
    re.IGNORECASE,
)
#: Names that tell how a page is laid out, not what stands in the element.
_LAYOUT_NAMES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|closed|collapsed|left|right|visible|hidden|enabled|disabled))(?!\S)", re.IGNORECASE)


def blocks(page: str) -> Iterator[tuple[tuple[str, ...], str]]:
    """The path of open elements and the raw text of each block of a page, in page order."""
    path: list[str] = []
    parts: list[str] = []
    at = 0
    for m in [*_TOKEN.finditer(page), None]:
        text = page[at : m.start() if m else len(page)]
        if text and not text.isspace():
            parts.append(text)
        elif text:
            parts.append(" ")
        if m is None:
            break
        at = m.end()
        closing, tag = m[2], (m[3] or "").lower()
        if not tag or tag in _INLINE:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if parts:
            yield tuple(path), "".join(parts)
            parts = []
        if tag in _EMPTY:
            continue
        names = [p.partition(" ")[0] for p in path]
        if closing:
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag) :]
            continue
        if names and names[-1] == "p":
            path.pop()
        elif tag in _CLOSES_ITSELF and tag in names:
            last = len(names) - 1 - names[::-1].index(tag)
            if not {*names[last:]} & _CLOSES_ITSELF[tag]:
                del path[last:]
        label = " ".join(a or b or c for a, b, c in _NAMED.findall(m[4])) if m[4] else ""
        path.append(f"{tag} {label}".strip())
    if parts:
        yield tuple(path), "".join(parts)


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def _clean(raw: str) -> str:
    return " ".join(html.unescape(raw).split())


def _kind(path: tuple[str, ...]) -> str:
    """The tags that lead to an element, and its own names."""
    return " ".join([*(label.partition(" ")[0] for label in path[:-1]), *path[-1:]])


def page_texts(found: Iterable[tuple[tuple[str, ...], str]]) -> dict[str, list]:
    """By kind of element: digests of different pages that have it, ``LEAST_PAGES`` at most, and of its texts."""
    texts: dict[str, set[str]] = {}
    whole, own_part = [], []
    for path, raw in found:
        if not any(_aside(label, False) for label in path) and (text := _clean(raw)):
            kind = _kind(path)
            if not _SHARED_TAGS & {*kind.split()}:
                texts.setdefault(_digest(kind), set()).add(_digest(f"{kind}\n{text}"))
            whole.append(text)
            if not any(_aside(label) for label in path):
                own_part.append(text)
    page = _digest("\n".join(own_part or whole))  # pages that differ in adverts only are the same
    return {kind: [[page], sorted(own)] for kind, own in texts.items()}


def align_texts(one: dict[str, list], other: dict[str, list]) -> dict[str, list]:
    """The texts that the pages of both sides share; those that differ become slots."""
    both = one | other
    for kind in one.keys() & other.keys():
        (pages, mine), (more, others) = one[kind], other[kind]
        both[kind] = [sorted({*pages, *more})[:LEAST_PAGES], sorted({*mine} & {*others})]
    return both


def template_texts(texts: dict[str, list]) -> list[str]:
    """Digests of the texts that enough different pages share."""
    return [text for pages, own in texts.values() if len(pages) == LEAST_PAGES for text in own]


def form(found: Iterable[tuple[tuple[str, ...], str]]) -> list:
    """The blocks of a page as a wrapper of its own: elements as [label, optional, repeated, characters, children]."""
    root: list = ["", 0, 0, 0, []]
    for path, text in found:
        node = root
        for label in path:
            if not node[4] or node[4][-1][0] != label:
                node[4].append([label, 0, 0, 0, []])
            node = node[4][-1]
        node[2] |= node[3] > 0  # the same place again: a repeated element
        node[3] += len(text)
    return root


def _folded(children: list) -> list:
    """Neighbours of a kind as one repeated element."""
    found: list = []
    for child in children:
        if found and found[-1][0] == child[0]:
            found[-1] = align(found[-1], child)
            found[-1][2] = 1
        else:
            found.append(child)
    return found


def align(one: list, other: list) -> list:
    """The wrapper that matches whatever either of two wrappers with the same label matches."""
    mine, others = _folded(one[4]), _folded(other[4])
    children: list = []
    matcher = SequenceMatcher(None, [c[0] for c in mine], [c[0] for c in others], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":
            children += [align(x, y) for x, y in zip(mine[a:b], others[c:d], strict=True)]
        else:
            children += [[x[0], 1, *x[2:]] for x in mine[a:b] + others[c:d]]
    return [one[0], one[1] | other[1], one[2] | other[2], one[3] + other[3], _folded(children)]


def _aside(label: str, named: bool = True) -> bool:
    """Whether an element is a menu, form or the like by its tag or, if ``named``, by its names."""
    tag, _, names = label.partition(" ")
    if tag in _ASIDE_TAGS:
        return True
    return named and tag not in ("html", "body", "main") and bool(_ASIDE_NAMES.search(_LAYOUT_NAMES.sub("", names)))


def article_label(wrapper: list) -> str:
    """Label of the element in which the article of the wrapper's pages stands.

    Names such as ``sidebar`` count against an element only while there is text outside such elements.
    """

    def walk(node: list, named: bool) -> Iterator[list]:
        for child in node[4]:
            if not _aside(child[0], named):
                yield child
                yield from walk(child, named)

    def size(node: list, named: bool = True) -> int:
        return node[3] + sum(size(child, named) for child in node[4] if not _aside(child[0], named))

    for named in (True, False):
        for tag in ("article", "main"):
            found = [node for node in walk(wrapper, named) if node[0].partition(" ")[0] == tag]
            if found and size(best := max(found, key=size), False):
                return best[0]
    named, node = size(wrapper) > 0, wrapper
    while inner := [c for c in node[4] if not _aside(c[0], named) and not c[2] and 2 * size(c, named) > size(node, named)]:
        node = max(inner, key=lambda child: size(child, named))
    return node[0]


def main_text(page: str, article: str, template: Collection[str] = ()) -> str:
    """The blocks inside the page's article, without menus, forms, notices, comments and texts of the template.

    A page without the element that its host's wrapper names is taken by its own form.
    """
    found = [*blocks(page)]
    tag = next((tag for tag in ("article", "main") if article.partition(" ")[0] == tag), None)

    def place(path: tuple[str, ...]) -> int:
        """How many elements lead to the article, or -1 outside it."""
        return next((k for k, label in enumerate(path) if label == article or label.partition(" ")[0] == tag), -1)

    if article and all(place(path) < 0 for path, _ in found):
        own = article_label(form(found))
        return main_text(page, own, template) if own != article else ""

    def texts(around: bool, inside: bool) -> list[tuple[str, str]]:
        """The kinds of element and texts of the article, with names of elements around and inside it counting or not."""
        kept = []
        for path, raw in found:
            start = place(path) if article else 0
            if start < 0 or any(_aside(label, around) for label in path[:start]):
                continue
            if any(_aside(label, inside) and label != "header" for label in path[start + 1 if article else 0 :]):
                continue
            if text := _clean(raw):
                kept.append((_kind(path), text))
        return kept

    kept = texts(True, True) or texts(False, True) or texts(False, False)
    own_texts = [(kind, text) for kind, text in kept if _digest(f"{kind}\n{text}") not in template] if template else kept
    if 2 * len(own_texts) <= len(kept):
        own_texts = kept
    return "\n\n".join(text for _, text in own_texts)


def _fold(frame: pd.DataFrame) -> pd.DataFrame:
    wrappers = [json.loads(text) for text in frame["wrapper"]]
    whole, texts = wrappers[0]
    for other, others in [*wrappers[1:], wrappers[0]]:  # the last alignment folds the neighbours of a lone page
        whole, texts = align(whole, other), align_texts(texts, others)
    return pd.DataFrame({"host": frame["host"][:1], "wrapper": [json.dumps([whole, texts])]})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and its ``wrapper`` as JSON, elements and texts, from all of its pages."""

    def forms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own: dict[str, tuple[list, dict]] = {}  # pages of a host within a batch are aligned before any shuffle
            for host, page in zip(frame["host"], frame["html"], strict=True):
                found = [*blocks(page)]
                new, texts = form(found), page_texts(found)
                new = align(new, ["", 0, 0, 0, new[4]])
                own[host] = (align(own[host][0], new), align_texts(own[host][1], texts)) if host in own else (new, texts)
            yield pd.DataFrame({"host": [*own], "wrapper": [json.dumps(x) for x in own.values()]})

    schema = "host string, wrapper string"
    parts = pages.select("host", "html").mapInPandas(forms, schema)
    parts = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(GROUPS))).applyInPandas(_fold, schema)
    return parts.groupBy("host").applyInPandas(_fold, schema)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, the ``text`` of its article and ``n_chars``, its code points."""
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))

    def labels(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            whole = [json.loads(text) for text in frame["wrapper"]]
            names, fixed = [article_label(tree) for tree, _ in whole], [template_texts(texts) for _, texts in whole]
            yield pd.DataFrame({"host": frame["host"], "article": names, "template": fixed})

    def texts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [main_text(*row) for row in zip(frame["html"], frame["article"], map(set, frame["template"]), strict=True)]
            yield pd.DataFrame({"page_id": frame["page_id"], "url": frame["url"], "text": found})

    spark, path = pages.sparkSession, new_run_dir(pages.sparkSession, "host-articles")
    host_wrappers(pages).mapInPandas(labels, "host string, article string, template array<string>").write.parquet(path)
    articles = spark.read.parquet(path)
    size = articles.agg(F.sum(100 + F.length("host") + F.length("article") + 20 * F.size("template"))).first()[0] or 0
    if size <= MOST_SENT_BYTES:  # else both sides are dealt out by host, and a join of stored rows can be split
        articles = F.broadcast(articles)
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return pages.join(articles, "host").mapInPandas(texts, schema).withColumn("n_chars", F.length("text").cast("long"))
