"""Main text of web pages by two-pass block rules.

A page is cut into text blocks at its block-level tags. The first pass decides
blocks by where they stand (menus, notices, forms), by link density, and by
length with stop-word density. The second pass gives every undecided block the
label of its nearest decided neighbours in the same section. Pages are
independent of each other, so this is one Arrow-batched pass without a shuffle.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from siteatlas.sources.tables import read_table

# Frequent function words of the languages handled, lower-case.
STOP_WORDS = frozenset(
    # English, German, French, Spanish
    """the of and to in is was that for on are with as by at be this it from or an have not
    der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an
    le la les de des et en un une du est que pour qui dans par sur pas au avec
    el los las y del se con una no es por para como su al lo más""".split()
)
# Tags that end the current block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol optgroup option p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
# Block tags that hold other blocks and so are tracked until they close.
CONTAINER_TAGS = BLOCK_TAGS - frozenset("h1 h2 h3 h4 h5 h6 hr li p dd dt option td th tr legend".split())
# Containers that never hold main text, and those that start a section of their own.
FURNITURE_TAGS = frozenset("aside dialog footer head nav".split())
# Blocks of running text, which may consist of one link.
PARAGRAPH_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p".split())
SECTION_TAGS = frozenset("article body html main".split())
# Words that make up a class, id or role of site furniture.
FURNITURE_NAMES = frozenset(
    """ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie
    cookies disclaimer disqus footer masthead menu menubar modal nav navbar navigation newsletter notice pagination
    popup promo promoted related share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Words that may stand beside them: "site-footer" is furniture, "has-sidebar" is not.
PLACE_NAMES = frozenset(
    """area bar block bottom box button buttons container content global header inner items left links list main outer page
    panel post posts primary right secondary section site top wrap wrapper""".split()
)
# Furniture that holds articles of its own, such as comments and teasers.
SIDE_TAGS = frozenset("aside dialog footer".split())
SIDE_NAMES = frozenset(
    """ad ads advert advertisement advertising comment comments disqus footer promo promoted related sidebar sponsor
    sponsored widget""".split()
)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Raw text runs to its end tag or the end of the page.
    r"|<(?P<raw>script|style|iframe|textarea)(?=[\s/>])(?:[^>]*(?<=[\s\"']/)>|.*?(?:</(?P=raw)\s*>|\Z))"
    # Other elements without main text are cut out if they close before the next one of their name.
    r"|<(?P<cut>noscript|template|object|svg|select|button)(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+>"
    r"(?:(?<=/>)|(?:[^<]++|<(?!/?(?P=cut)[\s/>]))*+</(?P=cut)\s*>)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*+)>"
    r"|<[/!?a-zA-Z][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
HIDDEN = re.compile(r"\btype\s*=\s*[\"']?hidden\b", re.IGNORECASE)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)


@dataclass
class Block:
    """One run of text between block-level tags."""

    text: str
    linked: int  # characters inside links
    section: int  # the article, main or body element that holds it
    in_article: bool
    furniture: bool
    paragraph: bool


@dataclass
class Form:
    """What a form holds outside articles; one with much text for its fields lays out a page."""

    fields: int = 0
    text: int = 0

    def is_layout(self, text_per_field: int = 300) -> bool:
        return self.text > text_per_field * self.fields


def _furniture(tag: str, attributes: str) -> int:
    """0 for an element that may hold main text, 1 for furniture, 2 for furniture that holds articles of its own."""
    level = 2 if tag in SIDE_TAGS else int(tag in FURNITURE_TAGS)
    for value in NAMES.findall(attributes):
        for name in value.strip("\"'").lower().split():
            parts = {p for p in re.split(r"[^a-z]+", name) if p}
            if parts & FURNITURE_NAMES and parts <= FURNITURE_NAMES | PLACE_NAMES:
                level = max(level, 2 if parts & SIDE_NAMES else 1)
    return level


def blocks(page: str) -> list[Block]:
    """The non-empty text blocks of a page, white space collapsed and character references decoded."""
    out: list[Block] = []
    in_forms: list[tuple[Block, Form]] = []
    pieces: list[str] = []
    open_tags: list[tuple[str, int, bool, int, Form | None]] = [("", 0, False, 0, None)]  # (tag, section, in article, furniture, form)
    linked, in_link, own_furniture, own_tag, sections, at = 0, False, 0, "", 0, 0

    def text_piece(raw: str) -> None:
        nonlocal linked
        text = unescape(raw)
        pieces.append(text)
        if in_link:
            linked += len(text.strip())

    def end_block() -> None:
        nonlocal linked
        if pieces:
            text = " ".join("".join(pieces).split())
            if text:
                _, section, in_article, furniture, form = open_tags[-1]
                block = Block(text, linked, section, in_article, bool(furniture or own_furniture), own_tag in PARAGRAPH_TAGS)
                out.append(block)
                if form and not block.furniture:
                    form.text += len(text)
                    in_forms.append((block, form))
            pieces.clear()
        linked = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            text_piece(page[at:m.start()])
        at = m.end()
        tag = (m["tag"] or "").lower()
        form = open_tags[-1][4]
        if form and not open_tags[-1][3] and (
                (m["raw"] or m["cut"] or "").lower() in ("textarea", "select", "button")
                or tag == "input" and not HIDDEN.search(m["attributes"])):
            form.fields += 1
        if tag == "a":
            in_link = not m["close"]
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCK_TAGS:
            end_block()
            own_furniture, own_tag = 0, "" if m["close"] else tag
            if m["close"]:
                depth = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
                if depth:
                    del open_tags[depth:]
            elif tag in SECTION_TAGS:
                sections += 1
                inside = tag in ("article", "main") or open_tags[-1][2]
                # Comments and teasers are often articles too, so they stay furniture.
                open_tags.append((tag, sections, inside, 2 if open_tags[-1][3] == 2 else 0, None))
            else:
                _, section, in_article, furniture, form = open_tags[-1]
                furniture = max(furniture, int(tag == "header" and not in_article), _furniture(tag, m["attributes"]))
                if tag in CONTAINER_TAGS:
                    open_tags.append((tag, section, in_article, furniture, Form() if tag == "form" else form))
                else:
                    own_furniture = furniture
    text_piece(page[at:])
    end_block()
    for block, form in in_forms:
        block.furniture = not form.is_layout()
    return out


def first_pass(block: Block, min_length: int, min_stop_words: float, max_links: float) -> bool | None:
    """True for main text, False for furniture, None if the block alone does not tell.

    Links decide about lists and loose text; a paragraph of an article may be one link.
    """
    if block.furniture:
        return False
    if block.linked > max_links * len(block.text):
        return None if block.in_article and block.paragraph else False
    if len(block.text) >= min_length:
        tokens = re.findall(r"\w+", block.text.lower())
        if sum(t in STOP_WORDS for t in tokens) >= min_stop_words * len(tokens):
            return True
    return None


def extract(page: str | None, min_length: int = 70, min_stop_words: float = 0.1, max_links: float = 0.5) -> str:
    """Main text of one page: its blocks in order, joined by line feeds; empty for a missing or empty page."""
    found = blocks(page or "")
    labels = [first_pass(b, min_length, min_stop_words, max_links) for b in found]

    def nearest(order: range) -> dict[int, tuple[int, bool]]:
        """The last decided block of the same section, seen in this order."""
        last: dict[int, tuple[int, bool]] = {}
        out = {}
        for i in order:
            if labels[i] is None:
                if found[i].section in last:
                    out[i] = last[found[i].section]
            elif not found[i].furniture:
                last[found[i].section] = (i, labels[i])
        return out

    before, after = nearest(range(len(found))), nearest(range(len(found) - 1, -1, -1))
    kept = []
    for i, block in enumerate(found):
        label = labels[i]
        if label is None:
            near = sorted((abs(j - i), not good) for j, good in (x[i] for x in (before, after) if i in x))
            label = not near[0][1] if near else block.in_article or len(block.text) >= min_length
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def _extract_all(pages: pd.Series) -> pd.Series:
    return pages.map(extract)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page as ``text_col``, replacing a column of that name.

    Every row stays, repeated ones too. A missing, empty or text-free page has
    an empty text.
    """
    return pages.withColumn(text_col, F.pandas_udf(_extract_all, "string")(F.col(html_col)))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of ``pages``."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
