"""Main text of web pages by the ratios of their tag paths.

Every piece of text hangs on a path of tags from the root.  Long running text with punctuation
comes in few, full nodes; menus and teasers come in many short ones.  For each path the text
length and the punctuation per node are summed, smoothed over neighbouring nodes of the page and
fused; paths over a threshold are content.  The article is the article or main element around most
of the content.  Without one it is the smallest element around most of the content, with the elements
beside it that are mostly content, all other content and the headings above.  What its tags declare
as navigation, notices, adverts, forms or reader comments never counts.  What only its names declare
so doesn't count either, unless the page's article is in it.

Inside an article the ratios decide what tags and names leave open: lists of short links are menus,
and an element named like related-work is content if its text reads like the article's.

A null or empty page, and one without content, gives an empty text.  Rows repeated are read each
for itself; only the named columns are used.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.runs import slices
from shelfmark.sources.tables import read_table

#: Elements without an end tag, and those that don't interrupt a line of text.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark picture q ruby s samp small source span "
             "strike strong sub sup time tt u var wbr".split())
#: Start tags that end an open element of the given kinds.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
CLOSES |= {t: {"p"} for t in "address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
                             "nav ol pre section table ul".split()}
#: Elements across which no start tag ends another one.
SCOPES = set("html body table ul ol dl div section article aside main nav header footer form blockquote".split())
#: Elements that are never part of an article.
FOREIGN = set("head nav footer aside form button select option dialog menu".split())
#: Words in a class, id or role that mark an element as foreign, if the article is elsewhere.
FOREIGN_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                    "cookies copyright disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices "
                    "pager pagination popup promo promoted related replies search share sharing sidebar signup social sponsor "
                    "sponsored subscribe teaser toolbar widget complementary contentinfo".split())
#: Those of them that hold articles which are not the page's own.
OTHERS = set("comment comments disqus related replies teaser".split())
#: Those of them for what readers wrote, which reads like an article.
READERS = set("comment comments disqus replies".split())
#: Words that say nothing about what an element named with them holds.
PLAIN_NAMES = set("area article articles bar block body bottom box button buttons card cards container content entry form group icon "
                  "inner item items js left link links list main news outer page panel post posts right row section site slot "
                  "stories story text title top unit wrap wrapper".split())
#: Words that turn a name into one of the layout around, such as no-sidebar.
LAYOUT = set("no not non without with has have hide hidden layout open closed enabled disabled".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.I | re.S)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HEADING = re.compile(r"h[1-6]$")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：،؟।]")


class Element:
    __slots__ = ("tag", "parent", "path", "foreign", "marks", "depth")

    def __init__(self, tag: str, parent: Element | None, names: str = ""):
        self.tag, self.parent = tag, parent
        self.path = (parent.path if parent else "") + "/" + tag
        self.depth = parent.depth + 1 if parent else 0
        inside = parent is not None and parent.within("article", "main")
        self.foreign = bool(parent and parent.foreign or tag in FOREIGN or tag == "header" and not inside)
        #: The elements from the root to here that names mark as foreign, by which words, and whether
        #: the names may mean something else.
        self.marks: tuple[tuple[Element, set[str], bool], ...] = parent.marks if parent else ()
        if tag not in ("html", "body", "article", "main"):
            words = [set(re.findall(r"[a-z]+", name)) for name in names.lower().split()]
            words = [w for w in words if w & FOREIGN_NAMES and w.isdisjoint(LAYOUT)]
            if words:
                unsure = bool(inside) and all(w - FOREIGN_NAMES - PLAIN_NAMES and w.isdisjoint(READERS) for w in words)
                self.marks += ((self, set().union(*words) & FOREIGN_NAMES, unsure),)

    def within(self, *tags: str) -> Element | None:
        node = self
        while node and node.tag not in tags:
            node = node.parent
        return node


def blocks(page: str) -> list[tuple[Element, str]]:
    """The page's texts in order, each with the block element it stands in, or the link if all of
    it is one; scripts, styles, comments and foreign elements are left out."""
    out: list[tuple[Element, list[str]]] = []
    plain: set[int] = set()  # places in ``out`` with text outside links
    here, at, fresh = Element("", None), 0, True

    def add(text: str) -> None:
        nonlocal fresh
        if not text or here.foreign:
            return
        block = here
        while block.tag in INLINE and block.parent:
            block = block.parent
        if fresh or not out or out[-1][0] is not block:
            out.append((block, []))
            fresh = False
        out[-1][1].append(html.unescape(text))
        if not text.isspace() and not here.within("a"):
            plain.add(len(out) - 1)

    for token in _TOKEN.finditer(page):
        add(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        fresh = fresh or tag not in INLINE
        if token[2]:
            node = here.within(tag)
            if node and node.parent:
                here = node.parent
            continue
        node = here
        while node.parent and node.tag not in SCOPES and node.tag not in CLOSES.get(tag, ()):
            node = node.parent
        if node.parent and node.tag in CLOSES.get(tag, ()):
            here = node.parent
        if tag not in VOID:
            here = Element(tag, here, " ".join(a or b or c for a, b, c in _NAMED.findall(token[4])))
    add(page[at:])
    joined = ((block if k in plain or _HEADING.match(block.tag) else Element("a", block), " ".join("".join(texts).split()))
              for k, (block, texts) in enumerate(out))
    return [(block, text) for block, text in joined if text]


def content_scores(found: list[tuple[Element, str]]) -> np.ndarray:
    """Fused tag-path ratios of the blocks: text per node times punctuation per node."""
    totals = defaultdict(lambda: [0, 0, 0])
    for block, text in found:
        total = totals[block.path]
        total[0] += 1
        total[1] += len(text)
        total[2] += len(_PUNCTUATION.findall(text))
    ratios = np.array([[totals[b.path][1] / totals[b.path][0], (1 + totals[b.path][2]) / totals[b.path][0]] for b, _ in found])
    smooth = ratios / 2 + (np.concatenate([ratios[:1], ratios[:-1]]) + np.concatenate([ratios[1:], ratios[-1:]])) / 4
    return np.sqrt(smooth[:, 0] * smooth[:, 1])


def _threshold(scores: np.ndarray) -> float:
    """The score from which a path is content."""
    return min(scores.mean(), scores.max() / 2)


def own_blocks(found: list[tuple[Element, str]]) -> list[tuple[Element, str]]:
    """The blocks without those in elements whose names mark them as foreign.

    An unsure mark doesn't hold if the blocks inside score like content.  No mark holds if the article
    is inside: the best blocks of the page's article or main elements, or of the whole page if it has
    none, are then all in marked elements.
    """
    if not any(block.marks for block, _ in found):
        return found
    scores = content_scores(found)
    declared = [k for k, (block, _) in enumerate(found) if (top := block.within("article", "main"))
                and not any(words & OTHERS for _, words, _ in top.marks)]
    wanted = declared or range(len(found))
    best = max(wanted, key=lambda k: scores[k])
    unsure = defaultdict(list)
    for (block, _), score in zip(found, scores, strict=True):
        for element, _, open_ in block.marks:
            if open_:
                unsure[element].append(score)
    void = {element for element, values in unsure.items() if np.mean(values) >= _threshold(scores)}

    def own(block: Element) -> bool:
        return all(element in void for element, *_ in block.marks)

    while not any(own(found[k][0]) and scores[k] >= scores[best] / 2 for k in wanted):
        void.add(next(element for element, *_ in found[best][0].marks if element not in void))
    return [(block, text) for block, text in found if own(block)]


def main_text(page: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space."""
    found = own_blocks(blocks(page or ""))
    if not found:
        return ""
    scores = content_scores(found)
    by_path = defaultdict(list)
    for (block, _), score in zip(found, scores, strict=True):
        by_path[block.path].append(score)
    least = _threshold(scores)
    chosen = {path for path, values in by_path.items() if np.mean(values) >= least}
    menus = {path for path, values in by_path.items() if path.endswith("/a") and np.mean(values) < least / 4}
    inside: dict[int, list] = {}
    whole = 0
    for block, text in found:
        if block.path in chosen:
            whole += len(text)
            node = block
            while node:
                inside.setdefault(id(node), [node, 0])[1] += len(text)
                node = node.parent
    article = max((n for n, size in inside.values() if size >= 0.7 * whole), key=lambda n: n.depth)
    declared = article.within("article", "main")
    article = declared or article
    while article.parent and (_HEADING.match(article.tag) or article.tag in ("a", "p", "pre", "li")):
        article = article.parent

    def belongs(block: Element) -> bool:
        node = block
        while node and node is not article:
            node = node.parent
        return node is not None or block.tag == "h1" and block.parent is article.parent

    keep = [belongs(block) and block.path not in menus for block, _ in found]
    if declared is None:
        above, node = set(), article
        while node:
            above.add(node)
            node = node.parent

        def branch(block: Element) -> Element:
            while block not in above and block.parent not in above:
                block = block.parent
            return block

        balance = defaultdict(int)  # text of content less other text
        for block, text in found:
            balance[branch(block)] += len(text) if block.path in chosen else -len(text)
        for k in range(len(found) - 1, -1, -1):
            block = found[k][0]
            beside = branch(block)
            keep[k] |= (block.path in chosen or beside not in above and balance[beside] > 0
                        or bool(_HEADING.match(block.tag)) and k + 1 < len(found) and keep[k + 1])
    kept = [x for x, wanted in zip(found, keep, strict=True) if wanted]
    if article.tag in ("", "html", "body"):  # no element holds the article alone: go by its first and last content
        places = [k for k, (block, _) in enumerate(kept) if block.path in chosen]
        first, last = places[0], places[-1]
        while first and _HEADING.match(kept[first - 1][0].tag):
            first -= 1
        kept = kept[first : last + 1]
    return " ".join(text for _, text in kept)


def extract(pages: DataFrame, markup: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(x) for x in batch.column("html").to_pylist()]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array(list(map(len, texts)), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", F.col(markup).alias("html")).mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(read_table(spark, data_dir, "pages"))
