"""Main text of web pages as the maximum-scoring run of words and tags.

A page is read as a sequence of words and tags.  Words score above zero, tags
below, by weights learned from pages that mark their article themselves; one
linear scan finds the contiguous region with the highest sum.  Parts of a page
that are never article text (menus, headers, footers, sidebars, adverts,
notices, forms, reader comments, scripts and styles) are left out before.
Where only a form or a class name marks such a part, it may be a wrapper of the
whole article: an article element in it counts in full, and other text in it
at a lower score.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.llm.batches import slices

# Weights are fitted on at most so many pages, those with the smallest hashes of their ids.
LABELLED_PAGES = 500

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.DOTALL,
)
# Behind the last > of a page no tag ends any more; only what begins like this still isn't text.
UNCLOSED = re.compile(r"(?P<name>(?P<close>(?P<attributes>)))<!(?:--|\[CDATA\[).*", re.DOTALL)
HINT = re.compile(r"""(?i)\b(?:class|id|role|itemprop|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
HIDDEN = re.compile(r"(?i)(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none")

# Elements whose content is raw text up to their own end tag.
RAW = frozenset({"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"})
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are never part of an article's text.
OUTSIDE = frozenset(
    "script style textarea title head nav footer aside form noscript template button select dialog menu svg iframe object canvas audio video".split()
)
# Of these, the ones that can stand inside a block of text without ending it.
EMBEDDED = frozenset("script style textarea noscript template button select svg iframe object canvas audio video".split())
# Elements that run on inside a block of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Words in class names and roles that mark such a part, whatever its element.
SIGNS = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies
    consent disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notification pagination pager
    popup promo promoted promotion related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe
    subscription toolbar widget complementary contentinfo search""".split()
)
# Block elements that can't stand inside a paragraph: their start ends an open one.
ENDS_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split()
)
# Score of a tag that no labelled page has outside of menus and the like.
UNSEEN = -0.25
MAIN = frozenset({"article", "main"})
MAIN_START = re.compile(r"(?i)<(?:article|main)[\s>]")
# Names such as has-sidebar speak of other parts, and post-header is the head of an article.
ABOUT_OTHERS = frozenset({"has", "with", "no", "without"})
ARTICLE_WORDS = frozenset({"post", "entry", "article", "story", "content"})
HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# What a word in a part marked by its class or a form scores.
WRAPPED = 0.1


def has_sign(attributes: str) -> bool:
    """Whether a class, id or role says that an element isn't article text."""
    for found in HINT.findall(attributes) if "=" in attributes else ():
        for name in re.sub(r"([a-z])([A-Z])", r"\1-\2", "".join(found)).lower().split():
            words = re.split(r"[^a-z]+", name)
            signs = SIGNS.intersection(words)
            if signs and words[0] not in ABOUT_OTHERS and (signs != {"header"} or ARTICLE_WORDS.isdisjoint(words)):
                return True
    return False


def marked_outside(name: str, attributes: str, in_main: bool) -> int:
    """2 if an element is never article text, 1 if only a form or its class or role says so, else 0."""
    if name in OUTSIDE and name != "form" or name == "header" and not in_main or attributes and HIDDEN.search(attributes):
        return 2
    # Class names speak of whole blocks: words and headings inside a text aren't taken out of it.
    whole = name not in ("html", "body", "main", "article") and name not in INLINE and name not in HEADINGS
    return int(name == "form" or whole and has_sign(attributes))


def tokens(page: str, wrapped: list[tuple[int, int]] | None = None, afresh: bool = False) -> Iterator[tuple[str, str, int, bool]]:
    """Tags and texts of a page: (tag or "", text, whether it is outside any article, inside a marked article).

    ``wrapped`` gets the places of parts that only a form or a class marks as
    outside.  With ``afresh``, an article element inside such a part is article text.
    """
    stack: list[tuple[str, int, bool]] = []
    outside, main = 0, False
    at, began = 0, None
    last = page.rfind(">")
    while True:
        if began is None and outside == 1:
            began = at
        elif began is not None and not outside:
            if wrapped is not None:
                wrapped.append((began, at))
            began = None
        match = (TOKEN if at <= last else UNCLOSED).search(page, at)
        text = page[at : match.start() if match else len(page)]
        if text:
            yield "", text, outside, main
        if not match:
            if wrapped is not None and began is not None:
                wrapped.append((began, len(page)))
            return
        at = match.end()
        if not (name := match["name"]):
            continue
        name = name.lower()
        if match["close"]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            yield "/" + name, "", outside, main
            # An end tag closes what is still open inside its element, but inline ends don't close blocks.
            if depth is not None and not (name in INLINE and any(n not in INLINE for n, _, _ in stack[depth + 1 :])):
                _, outside, main = stack[depth]
                del stack[depth:]
            continue
        if name in ENDS_P:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == "p" or stack[i][0] not in INLINE), None)
            if depth is not None and stack[depth][0] == "p":
                _, outside, main = stack[depth]
                del stack[depth:]
        before = (name, outside, main)
        hidden = outside if outside == 2 else max(outside, marked_outside(name, match["attributes"], main))
        if afresh and hidden == 1 and name in MAIN and not has_sign(match["attributes"]):
            hidden = 0
        yield name, "", hidden, main
        if name in RAW:
            end = re.compile(rf"(?i)</{re.escape(name)}\s*>").search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not match["attributes"].endswith("/"):
            stack.append(before)
            outside, main = hidden, main or name in MAIN


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Tag scores from pages that mark their article: the more a tag belongs outside of it, the lower.

    Scores lie between -3 and just under 0.  Parts that are never article text
    don't count, since they are left out anyway.
    """
    inside, around = Counter(), Counter()
    for page in pages:
        for tag, _, outside, main in tokens(page):
            if tag and not outside:
                (inside if main else around)[tag] += 1
    if not inside:
        return {}
    total_in, total_out = sum(inside.values()), sum(around.values())
    return {
        tag: max(-3.0, min(-0.01, math.log(((inside[tag] + 0.5) / (total_in + 1)) / ((around[tag] + 0.5) / (total_out + 1)))))
        for tag in inside.keys() | around.keys()
    }


def best_region(
    page: str, weights: dict[str, float], wrapped: list[tuple[int, int]] | None = None, afresh: bool = False
) -> tuple[float, str, bool]:
    """Score and text of the best region, and whether the page marks an article: blocks in page order, white space as one space, an empty line between blocks.

    Words score 1, or -1 outside the marked article on a page that has one.
    Parts that are never article text count for nothing, so that an advert
    between two paragraphs doesn't cut the article.
    """
    items: list[tuple[str, float, bool]] = []  # (text of a block, score, inside a marked article)
    current: list[str] = []
    inside = False

    def close() -> None:
        if current and (text := " ".join(html.unescape("".join(current)).split())):
            items.append((text, float(text.count(" ") + 1), inside))
        current.clear()

    for tag, text, outside, main in tokens(page, wrapped, afresh):
        if tag == "br":
            current.append(" ")
        elif tag:
            if tag.lstrip("/") not in INLINE | EMBEDDED:
                close()
                items.append(("", 0.0 if outside else weights.get(tag, UNSEEN), False))
        elif not outside:
            current.append(text)
            inside = main
    close()
    marked = any(text and main for text, _, main in items)
    total = best = 0.0
    begin = start = end = 0
    for i, (text, score, main) in enumerate(items):
        if total <= 0:
            total, begin = 0.0, i
        total += -score if text and marked and not main else score
        if total > best:
            best, start, end = total, begin, i + 1
    return best, "\n\n".join(text for text, _, _ in items[start:end] if text), marked


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best region of a page, or of its largest wrapped part if that scores higher at ``WRAPPED`` a word."""
    rest, share, best, text = page or "", 1.0, 0.0, ""
    while share * len(rest) > best:
        wrapped: list[tuple[int, int]] = []
        score, found, marked = best_region(rest, weights, wrapped)
        if not marked and any(MAIN_START.search(rest, *span) for span in wrapped):
            score, found, marked = max((score, found, marked), best_region(rest, weights, afresh=True))
        if share * score > best:
            best, text = share * score, found
        if marked or not wrapped:
            break
        start, end = max(wrapped, key=lambda span: span[1] - span[0])
        rest, share = rest[start:end], share * WRAPPED
    return text


def page_weights(pages: DataFrame, html_col: str = "html", id_col: str = "page_id") -> dict[str, float]:
    """Weights learned from at most ``LABELLED_PAGES`` pages that mark their article with an element."""
    labelled = pages.filter(F.lower(html_col).rlike("<(article|main)[ >]")).select(
        F.xxhash64(id_col).alias("order"), F.xxhash64(html_col).alias("version"), F.col(html_col).alias("html")
    )
    # The sample is drawn from hashes alone, so that no task gathers whole pages of all the others.
    drawn = labelled.select("order", "version").distinct().orderBy("order", "version").limit(LABELLED_PAGES)
    chosen = labelled.join(F.broadcast(drawn), ["order", "version"]).dropDuplicates(["order", "version"])
    return learn_weights([row["html"] for row in chosen.toLocalIterator()])


def extract(pages: DataFrame, weights: dict[str, float], html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """``keep`` columns with ``text``, the main text of every page; empty for NULL and for pages without any."""
    schema = pages.select(*keep).schema.add("text", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "__html"):
            texts = [main_text(page, weights) for page in batch.column("__html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(keep))), pa.array(texts, pa.string())], names=schema.names)

    return pages.select(*keep, pages[html_col].alias("__html")).mapInArrow(run, schema)
