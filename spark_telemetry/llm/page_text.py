"""Main text of web pages by text-to-tag ratio.

The page is read once as a stream of parser events.  Block elements cut it into
lines; every line has the ratio of its text to its tags, link text counting as
none.  The ratios are smoothed with a Gaussian, and lines above a threshold form
the content region (Weninger, Hsu and Han, "CETR").  Elements whose meaning rules
them out, such as navigation or forms, never enter it, and where a page marks its
article, the article's own lines are the region the ratios are measured in.  An
element's name, such as "sidebar", rules it out too, unless it is a wrapper around
the article ("has-sidebar"), which shows by what it holds.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements that begin a new line of the page.
BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary
    table tbody td tfoot th thead title tr ul""".split())
#: Elements whose text is never part of an article.
OUTSIDE = frozenset("""aside audio button canvas datalist dialog footer form head header iframe menu nav noscript object
    script select style svg template textarea title video""".split())
#: Words in an element's class, id or role that say the same.
OUTSIDE_NAMES = re.compile(r"""(?<![a-z])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|discussion|disqus|
    footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|replies|respond|share|
    sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)(?![a-z])""", re.X)
#: Those of them that may have more text than the article.
LONG_NAMES = re.compile(r"(?<![a-z])(comments?|discussion|disqus|related|replies|respond)(?![a-z])")
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a page uses to hold its article, and those whose end closes whatever is open inside.
ARTICLE = frozenset(("article", "main"))
SPREAD = 1.0
#: Share of the ratios' mean and deviation that a line must reach, in a marked article and elsewhere.
IN_ARTICLE, ELSEWHERE = 0.02, 0.5


class _Lines(HTMLParser):
    """Collects (pieces of text, tags, inside the article) line by line.

    A piece is (text, whether it is outside links, numbers of the elements around it whose names would rule it out)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[list[tuple[str, bool, tuple[int, ...]]], int, bool]] = []
        self.open: list[tuple[str, bool, int | None]] = []  # element, whether it is outside the article, number if named so
        self.outside = self.links = self.articles = self.tags = 0
        self.text: list[tuple[str, bool, tuple[int, ...]]] = []
        self.named: tuple[int, ...] = ()
        self.long: list[bool] = []  # by number, whether the name is one of LONG_NAMES
        self.around: dict[str, list[tuple[int, ...]]] = {tag: [] for tag in ARTICLE}

    def end_line(self) -> None:
        if self.text:
            self.found.append((self.text, self.tags, self.articles > 0))
            self.text, self.tags = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower().replace("_", "-")
        out, number = tag in OUTSIDE and not (tag == "header" and self.articles), None
        named = bool(names and OUTSIDE_NAMES.search(names))
        if tag in ARTICLE:
            if not self.outside and (tag == "main" or not named):
                self.around[tag].append(self.named)
        elif named and tag not in ("body", "html"):
            number = len(self.long)
            self.long.append(bool(LONG_NAMES.search(names)))
            self.named += (number,)
        self.open.append((tag, out, number))
        self.outside += out
        self.links += tag == "a"
        self.articles += tag in ARTICLE

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag not in ("p", "div", "span", "b", "i"):  # a browser ignores the slash of these
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if at is None:
            return
        # an end tag of a phrase doesn't reach beyond the block it stands in
        if tag not in BLOCKS and any(name in BLOCKS for name, *_ in self.open[at + 1:]):
            return
        for name, out, number in self.open[at:]:
            self.outside -= out
            self.named = self.named[:-1] if number is not None else self.named
            self.links -= name == "a"
            self.articles -= name in ARTICLE
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.outside:
            self.text.append((data, not self.links, self.named))

    def wrappers(self) -> set[int]:
        """Named elements that hold the page's article: its <main>, or as much text as the page has beside them.

        Comments and the like don't count as text beside, and are wrappers only around every <article>."""
        around, held, short = self.around["article"], Counter(), Counter()
        for pieces, _, _ in self.found:
            for text, plain, named in pieces:
                if plain and (size := len(text.strip())):
                    held.update(dict.fromkeys(named, size))
                    if not any(self.long[n] for n in named):
                        short.update(dict.fromkeys((-1, *named), size))
        return {n for n, long in enumerate(self.long) if any(n in named for named in self.around["main"])
                or (around and all(n in named for named in around) if long else True)
                and held[n] and (held if long else short)[n] >= short[-1] - short[n]}

    def lines(self, allowed: set[int]) -> list[tuple[str, int, int, bool]]:
        """(text, characters outside links, tags, inside the article) of every line, without what names rule out."""
        lines, tags = [], 0
        for pieces, more, article in self.found:
            kept = [(text, plain) for text, plain, named in pieces if allowed.issuperset(named)]
            text, tags = " ".join("".join(text for text, _ in kept).split()), tags + more
            if text:
                lines.append((text, sum(len(text) for text, plain in kept if plain), tags, article))
                tags = 0
        return lines


def _smoothed(ratios: list[float], spread: float) -> list[float]:
    """Gaussian mean of every ratio and its neighbours."""
    reach = math.ceil(2 * spread)
    kernel = [math.exp(-(d * d) / (2 * spread * spread)) for d in range(-reach, reach + 1)]
    found = []
    for i in range(len(ratios)):
        near = [(kernel[d + reach], ratios[i + d]) for d in range(-reach, reach + 1) if 0 <= i + d < len(ratios)]
        found.append(sum(w * r for w, r in near) / sum(w for w, _ in near))
    return found


def main_text(html: str, spread: float = SPREAD) -> str:
    """The article of one page: its blocks in page order, joined by one space.

    White space within a block becomes one space.  A line belongs to the content if
    its smoothed ratio reaches a share of the mean ratio and of the ratios' spread: half
    elsewhere, but little in a marked article, whose short lines belong to it and whose
    lists of links don't.  If a page's text is links alone, link text counts like other
    text.  If names would rule out all text, they rule out none.
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    found = parser.lines(parser.wrappers()) or parser.lines(set(range(len(parser.long))))
    marked = [line for line in found if line[3]]
    lines = marked or found
    linked = not any(plain for _, plain, _, _ in lines)
    ratios = _smoothed([(len(text) if linked else plain) / max(tags, 1) for text, plain, tags, _ in lines], spread)
    mean = sum(ratios) / max(len(ratios), 1)
    deviation = math.sqrt(sum((r - mean) ** 2 for r in ratios) / max(len(ratios), 1))
    threshold = min(deviation, mean) * (IN_ARTICLE if marked else ELSEWHERE)
    return " ".join(text for (text, _, _, _), ratio in zip(lines, ratios) if ratio > threshold)


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Every row as (page, text): ``page`` is the whole input row, whatever its
    columns are named.  A null or empty page has an empty text."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(html.as_py() or "") for html in pages], pa.string())

    return pages.select(F.struct(*pages.columns).alias("page"), extract(F.col(html_col)).alias("text"))


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_text(spark.read.parquet(f"{tables}/pages.parquet"))
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))
