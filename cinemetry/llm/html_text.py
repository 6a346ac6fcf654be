"""Main text of web pages by two passes over their blocks.

The first pass decides blocks on their own: containers that hold menus, adverts,
notices, forms or reader comments and blocks made of links are boilerplate;
blocks long enough with the share of stop words that running text has are
content. On a page without any, in a language whose stop words are not known, length
and links decide. The second pass gives every undecided block, mostly short ones, the
label of the nearest decided block of its section.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetry.llm.tables import read_corpus, text_measures

LONG_BLOCK = 70            # characters from which a block can be decided as content
STOP_WORD_SHARE = 0.15
LINK_SHARE = 0.5           # of a block's characters inside links
CHARS_AT_ONCE = 4_000_000

# Frequent function words of the four languages of the corpus.
STOP_WORDS = frozenset("""
a an and are as at be by for from has have he in is it not of on or that the this to was were which will with you
au aux avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui se sur un une
als auf das dem den der des die ein eine einer er es für hat im in ist mit nicht sich sie und von war zu
al como con de del el en es la las lo los más no para pero por que se su un una y
""".split())

BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav noscript select".split())
# Words in class, id or role attributes that name such containers.
BOILERPLATE_NAMES = frozenset("""
ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent contentinfo cookie
cookies copyright disqus footer form header login masthead menu nav navbar navigation newsletter notice pagination popup
promo promoted related replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
# Containers that can be layout around the whole text, unless a name says that they hold texts of others.
LAYOUT_TAGS = frozenset(["form"])
OTHERS_NAMES = frozenset("""ad ads advert advertisement adverts comment comments disqus promo promoted related replies
sponsor sponsored""".split())
SKIPPED = "script|style|template|textarea|title|svg|iframe|object"
MAIN_TAGS = frozenset(["article", "main"])
# Elements that end a block; those of SECTIONS also enclose others.
SECTIONS = frozenset("""article aside blockquote body button center details dialog div dl fieldset figure footer form
header main menu nav noscript ol section select table ul""".split())
BREAKS = SECTIONS | frozenset("""address br caption dd dt figcaption h1 h2 h3 h4 h5 h6 head hr html legend li option p
pre summary tbody td tfoot th thead tr""".split())

# Elements that end where the next of their kind starts; a paragraph ends at any block.
ITEMS = frozenset("dd dt li option p td th tr".split())

_PARTS = re.compile(rf"""
    <!--.*?(?:-->|\Z) | <[!?][^>]*(?:>|\Z)
  | <svg\b(?:"[^"]*"|'[^']*'|[^'">])*(?<=/)>
  | <(?P<skip>{SKIPPED})\b[^>]*(?:>.*?(?:</(?P=skip)\s*>|\Z)|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^'">])*)(?:>|\Z)
  | (?P<text>[^<]+|<)""", re.I | re.S | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_TARGET = re.compile(r"""(?:^|[\s"'/])href\s*=""", re.I)
_WORDS = re.compile(r"[^\W\d_]+")


@dataclass(eq=False)
class Container:
    """An element whose tag or names say that it holds no content."""

    layout: bool             # may as well be layout around the content
    section: int             # number of the enclosing article, 0 outside
    has_article: bool = False


@dataclass
class Block:
    text: str
    linked: int              # characters inside links
    containers: tuple[Container, ...]
    section: int             # number of the enclosing article, 0 outside
    boilerplate: bool = False    # lies in a container known to hold no content
    label: bool | None = None


def _boilerplate_names(attributes: str) -> set[str]:
    return {w.lower() for found in _NAMES.findall(attributes) for value in found
            for w in _WORDS.findall(re.sub(r"(?<=[a-z])(?=[A-Z])", " ", value))} & BOILERPLATE_NAMES


def _of_others(attributes: str) -> set[str]:
    """Names that say that an article is a teaser, an advert or a comment; 'has-comments' says no such thing."""
    return {m[0] for found in _NAMES.findall(attributes) for value in found for token in value.lower().split()
            if (m := _WORDS.match(token))} & OTHERS_NAMES


def mark_boilerplate(blocks: list[Block], has_article: bool) -> None:
    """Mark the blocks in containers without content.

    A container with most of the page's running text is layout: one inside an
    article or on a page without any, or one around the only articles there are.
    """
    for block in blocks:
        block.boilerplate = bool(block.containers)
    possible = {c for b in blocks for c in b.containers
                if (c.layout and (c.section or not has_article)) or c.has_article}
    if not possible:
        return
    running = [(b, len(b.text)) for b in blocks if is_running_text(b)]
    total = sum(n for _, n in running)
    elsewhere = any(not b.containers for b, _ in running)
    held: Counter[Container] = Counter()
    for block, n in running:
        for container in block.containers:
            held[container] += n
    layout = {c for c in possible if (c.layout or not elsewhere) and 2 * held[c] > total}
    for block in blocks:
        block.boilerplate = any(c not in layout for c in block.containers)


def split_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with white space squeezed and references decoded."""
    blocks: list[Block] = []
    open_sections: list[tuple[str, tuple[Container, ...], int]] = []     # tag, containers without content, article
    pieces: list[str] = []
    linked = articles = 0
    links = False
    holder, inside = "", 0       # the last block element opened before a link, and those open inside it
    item: tuple[str, tuple[Container, ...]] = ("", ())     # the last paragraph or table cell with a telling name

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            _, containers, article = open_sections[-1] if open_sections else ("", (), 0)
            blocks.append(Block(text, min(linked, len(text)), containers + item[1], article))
        pieces.clear()
        linked = 0

    for part in _PARTS.finditer(page):
        if (text := part["text"]) is not None:
            pieces.append(text)
            if links:
                linked += len(" ".join(html.unescape(text).split()))
            continue
        tag = (part["tag"] or "").lower()
        if tag == "a":
            links, inside = not part["end"] and bool(_TARGET.search(part["attributes"])), 0
        if tag not in BREAKS:
            continue
        close()
        if tag not in ("br", "hr"):
            # A link without an end tag ends with the block that it stands in.
            if links and not inside and (part["end"] or holder == "p" or (holder == tag and tag in ITEMS)):
                links = False
            inside += -1 if part["end"] else 1
            if not links:
                holder = "" if part["end"] else tag
        if tag == item[0] or (item[0] == "p" and tag not in ("br", "hr")):
            item = ("", ())
        if tag not in SECTIONS:
            if tag in ITEMS and not part["end"] and (names := _boilerplate_names(part["attributes"])):
                item = (tag, (Container(not names & OTHERS_NAMES, open_sections[-1][2] if open_sections else 0),))
            continue
        if part["end"]:
            if any(tag == name for name, *_ in open_sections):
                while open_sections.pop()[0] != tag:
                    pass
            continue
        _, containers, article = open_sections[-1] if open_sections else ("", (), 0)
        if tag in MAIN_TAGS and _of_others(part["attributes"]):
            containers += (Container(False, article),)
        elif tag in MAIN_TAGS:
            # An article is content whatever the layout around it is called, but not among texts of others.
            containers = tuple(c for c in containers if not c.layout)
            for container in containers:
                container.has_article = True
            if not article:
                articles += 1
                article = articles
        # The header of an article holds its title, not the site's.
        elif tag != "body" and not (tag == "header" and article):
            names = _boilerplate_names(part["attributes"])
            if names or tag in BOILERPLATE_TAGS:
                layout = (tag in LAYOUT_TAGS or tag not in BOILERPLATE_TAGS) and not names & OTHERS_NAMES
                containers += (Container(layout, article),)
        open_sections.append((tag, containers, article))
    close()
    mark_boilerplate(blocks, articles > 0)
    return blocks


def is_long_text(block: Block) -> bool:
    return len(block.text) >= LONG_BLOCK and block.linked <= LINK_SHARE * len(block.text)


def is_running_text(block: Block) -> bool:
    """Whether a block is long, mostly outside links and has its share of stop words."""
    if not is_long_text(block):
        return False
    words = _WORDS.findall(block.text.lower())
    return sum(w in STOP_WORDS for w in words) >= STOP_WORD_SHARE * max(len(words), 1)


def decide(block: Block, known_language: bool = True) -> bool | None:
    """True for content, False for boilerplate, None if the block alone does not tell."""
    if block.boilerplate or block.linked > LINK_SHARE * len(block.text):
        return False
    return (is_running_text(block) if known_language else is_long_text(block)) or None


def main_text(page: str) -> str:
    """The content blocks of a page, joined by one space.

    An undecided block takes the label of the nearest decided one of the same
    article, or outside articles of the rest of the page, known containers left
    aside; at equal distance content wins. Links inside an article, such as its
    author's, tell nothing about their neighbours. With no such block it is
    content, unless the page has an article elsewhere.
    """
    blocks = split_blocks(page)
    has_article = any(b.section and not b.boilerplate for b in blocks)
    known_language = any(is_running_text(b) for b in blocks)
    # Links tell about their neighbours only where there is running text to tell them from.
    has_content = any(decide(b, known_language) for b in blocks)
    for section in {b.section for b in blocks}:
        own = [b for b in blocks if b.section == section and not b.boilerplate]
        first = [decide(b, known_language) for b in own]
        decided = [i for i, label in enumerate(first) if label or (label is False and not section and has_content)]
        default = bool(section) or not has_article
        at = 0
        for i, block in enumerate(own):
            while at < len(decided) and decided[at] < i:
                at += 1
            near = [(abs(j - i), not first[j]) for j in decided[max(at - 1, 0):at + 1]]
            block.label = first[i] if first[i] is not None else not min(near)[1] if near else default
    return " ".join(b.text for b in blocks if b.label)


def text_of(page: str = "html") -> Column:
    """The main text of a column of pages; empty for null pages and pages without any."""
    texts = text_measures(lambda pages: pa.StructArray.from_arrays(
        [pa.array(map(main_text, pages), pa.string())], ["text"]), "text string", CHARS_AT_ONCE)
    return texts(F.col(page))["text"]


def extract_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page; repeated rows give repeated results."""
    return (pages.select("page_id", "url", text_of("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return extract_pages(read_corpus(spark, folder, "pages"))
