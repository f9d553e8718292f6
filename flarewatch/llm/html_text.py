"""Main text of web pages, by two passes of rules over blocks of text.

The page is cut into blocks where block-level markup starts or ends.  The
first pass looks at each block alone: text in page furniture (navigation,
header, footer, forms, containers named as adverts, comments and the like) or
mostly in links is dropped.  Long enough text with a normal share of stop words
is kept and short blocks stay undecided.  An article element is one more piece
of evidence: inside it stop words are not needed, and outside it, on a page that
has one, text must be longer, since articles may hold the main text or only
teasers of other pages.  The second pass gives each undecided block the label of
its nearest decided neighbour.  Where the page has no decided text at all,
undecided blocks are kept, except for a few words outside its article.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a about all an and are as at be been but by can for from had has have he her his i if in into is it its more no not of
on or our she so than that the their there they this to was we were what when which who will with would you your
au aux avec ce ces dans de des du elle en est et eux il je la le les leur lui ma mais me mes mon ne nos notre nous on ou
par pas pour qu que qui sa se ses son sur ta te tes toi ton tu un une vos votre vous
aber als am an auch auf aus bei bin bis da das dass dem den der des die dir doch du durch ein eine einem einen einer er
es für hat ich ihr im in ist ja mich mir mit nach nicht noch nur ob oder ohne sich sie sind so um und uns von vor war
was wenn wie wir zu zum zur
al algo como con contra de del desde donde el ella ellos en entre era es esta este esto fue ha hay la las le lo los más
me mi muy nada ni no nos o para pero por que se ser si sin sobre son su sus también te tu un una y ya yo
""".split())

SKIPPED = frozenset("script style noscript template svg math canvas iframe object select option textarea button head title".split())
RAW_TEXT = frozenset("script style iframe textarea title".split())  # only their end tag is markup inside them
UNNESTED = frozenset("select option button".split())  # a second start tag means that the first has no end tag
FURNITURE = frozenset("nav header footer aside form dialog menu".split())
ARTICLE = frozenset("article main".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
strike strong sub sup time tt u var wbr img""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_BLOCK = frozenset("p li dt dd td th tr".split())

# Words in the class names, id or role of containers that hold no main text.
_FURNITURE_NAME = re.compile(
    r"(?:^|[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu\w*|header|footer|foot|sidebar|side|aside|widget\w*|"
    r"comments?|commentlist|disqus\w*|replies|respond|discussion|cookies?|consent|gdpr|notices?|notification\w*|alert|popup|modal|"
    r"overlay|newsletter|subscri\w*|signup|login|share|sharing|social|related|recommend\w*|breadcrumbs?|pagination|pager|toolbar|"
    r"search|copyright|legal|disclaimer|complementary|contentinfo|navigation)(?:$|[_-])", re.I)
# A class name that begins like this tells what a container has, lacks or is about, not what it is.
_DESCRIBES = re.compile(r"(?:has|have|no|not|with|without|hide|show|category|cat|tag|topic|section|type|format|theme|layout|page|post)[_-]", re.I)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]+)))?")
_UNSHOWN = re.compile(r"display\s*:\s*none", re.I)
# A quote opens a value only right after the equals sign.
_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|"
                     r"<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*(?:\"|$)|=\s*'[^']*(?:'|$)|[^>])*+)(?:>|$)", re.S)
_WORDS = re.compile(r"[^\W\d_]+")

GOOD, BAD, SHORT = 1, -1, 0
LEAST_WORDS = 10  # of a block that is judged by itself; twice as many outside the article of a page


def _opens_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag == "header" and in_article:  # an article's own header holds its headline
        return False
    if tag in FURNITURE:
        return True
    if not attributes or tag in ("html", "body"):
        return False
    found = {name.lower(): quoted or single or bare for name, quoted, single, bare in _ATTRIBUTE.findall(attributes)}
    if "hidden" in found or found.get("aria-hidden", "").lower() == "true" or _UNSHOWN.search(found.get("style", "")):
        return True
    return tag not in ARTICLE and any(_FURNITURE_NAME.search(name) and not _DESCRIBES.match(name)
                                      for key in ("class", "id", "role") for name in found.get(key, "").split())


def _tags(html: str) -> tuple[list[tuple[int, int, bool, str, str]], dict[int, int]]:
    """Markup as ``(start, end, closes, tag, attributes)``, and where skipped elements end, by their start.

    A skipped element without an end tag is not among the latter, so that only
    its start tag is skipped; raw text without one lasts to the end of the page.
    """
    found, ends, at = [], {}, 0
    opened: dict[str, list[int]] = defaultdict(list)
    while match := _MARKUP.search(html, at):
        start, at = match.span()
        closes, tag, attributes = bool(match[1]), (match[2] or "").lower(), match[3] or ""
        drawing = bool(opened["svg"] or opened["math"])
        empty = attributes.endswith("/") and (drawing or tag in ("svg", "math"))
        if tag in SKIPPED and closes:
            if opened[tag]:
                ends[opened[tag].pop()] = at
        elif tag in RAW_TEXT and not empty and not (drawing and tag == "title"):
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|$)", re.I).search(html, at)
            at = ends[start] = end.end() if end else len(html)
        elif tag in SKIPPED and not empty:
            if tag in UNNESTED:
                opened[tag].clear()
            opened[tag].append(start)
        found.append((start, at, closes, tag, attributes))
    return found, ends


def blocks(html: str) -> list[tuple[str, int, bool, bool]]:
    """Blocks of the page in order: text, characters of it in links, in furniture, in an article."""
    found: list[tuple[str, int, bool, bool]] = []
    stack: list[tuple[str, bool, bool]] = []  # open elements: tag, in furniture, in an article
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def end_block():
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append((text, linked, *(stack[-1][1:] if stack else (False, False))))
        parts.clear()
        linked = 0

    def add(text: str):
        nonlocal linked
        parts.append(text)
        if in_link:
            linked += len(text.strip())

    tags, ends = _tags(html)
    for start, end, closes, tag, attributes in tags:
        if start < at:  # inside a skipped element
            continue
        add(html[at:start])
        at = ends.get(start, end)
        if not tag or tag in SKIPPED:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag == "a":
            in_link = not closes
        if tag in INLINE and not (not closes and _opens_furniture(tag, attributes, False)):
            if closes and any(tag == open_tag for open_tag, _, _ in stack[-1:]):
                end_block()
                stack.pop()
            continue
        end_block()
        furniture, article = stack[-1][1:] if stack else (False, False)
        if closes:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in CLOSED_BY_BLOCK and stack and stack[-1][0] == tag:
                stack.pop()
                furniture, article = stack[-1][1:] if stack else (False, False)
            stack.append((tag, furniture or _opens_furniture(tag, attributes, article), article or tag in ARTICLE))
    add(html[at:])
    end_block()
    return found


def label(text: str, linked: int, article: bool, has_article: bool) -> int:
    """First pass: the label of one block outside page furniture by itself."""
    if linked > 0.5 * len(text):
        return BAD
    words = _WORDS.findall(text.lower())
    if len(words) < (2 * LEAST_WORDS if has_article and not article else LEAST_WORDS):
        return SHORT
    return GOOD if article or _stop_share(words) >= 0.15 or len(words) >= 60 else SHORT


def _stop_share(words: list[str]) -> float:
    return sum(word in STOP_WORDS for word in words) / len(words)


def main_text(html: str | None) -> str:
    """The kept blocks, joined by a space; empty for null, empty and text-free pages."""
    page = [(text, linked, article) for text, linked, furniture, article in blocks(html or "") if not furniture]
    has_article = any(article for _, _, article in page)
    first = [label(*block, has_article) for block in page]
    outside = sum(len(_WORDS.findall(text)) for own, (text, _, article) in zip(first, page) if own == SHORT and not article)
    few_outside = has_article and outside < 2 * LEAST_WORDS
    before, after = _nearest(first), _nearest(first[::-1])[::-1]
    kept = []
    for own, (text, _, article), (back, left), (ahead, right) in zip(first, page, before, after):
        if own == SHORT:
            # On a tie between unlike neighbours the block after it decides: headlines precede their text.
            if GOOD in first:
                own = left if back < ahead else right
            elif article or not few_outside:
                own = GOOD
        if own == GOOD:
            kept.append(text)
    return " ".join(kept)


def _nearest(labels: list[int]) -> list[tuple[int, int]]:
    """For each block: distance to the last decided block before it, and that block's label."""
    found, distance, last = [], len(labels), BAD
    for own in labels:
        distance += 1
        found.append((distance, last))
        if own != SHORT:
            distance, last = 0, own
    return found


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``main_text`` (never null) to every row of ``pages``, from its column ``html``.

    Pages are independent: repeated rows give repeated results.  A column of
    the table named ``main_text`` is replaced.
    """
    pages = pages.drop("main_text")
    place = pages.columns.index("html")
    schema = T.StructType([*pages.schema.fields, T.StructField("main_text", T.StringType())])

    def extract(batches):
        import pyarrow as pa

        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(place)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=schema.names)

    return pages.mapInArrow(extract, schema)
