"""Main text of web pages.

Pages are read as a stream of parser events.  Every block of text becomes a line
with a text-to-tag ratio; the ratios are smoothed with a Gaussian, and lines above
a threshold mark the content.  The regions (``article``, ``main``) that hold such
lines are the main text.  Menus, headers, footers, sidebars, notices, adverts,
forms, scripts, styles and reader comments are left out wherever they stand.

Results for odd input: a null or empty page has an empty text; a page without any
text outside the left-out parts has an empty text; repeated pages each give a row;
columns of the input other than the html column are returned unchanged.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HEAD = frozenset("base link meta noscript script style template title".split())
#: Elements whose text joins the line it stands in.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold main text.
LEFT_OUT = frozenset(
    "aside audio button canvas datalist dialog footer form frameset head iframe input label map menu nav noscript object"
    " optgroup option script select style svg template textarea title video".split()
)
ROLES_LEFT_OUT = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
#: Words in class names and ids of parts that are not main text.
NAMED_LEFT_OUT = re.compile(
    r"(?:^|\s)(?!(?:has|with|no|without|article|entry|post)[-_])(?:[\w-]+[-_])?"
    r"(?:ads?|adverts?|advertisements?|adsense|adbox|adslot|sponsor(?:ed)?|promos?|promotion|banner|cookies?|consent|gdpr|notices?"
    r"|alerts?|popup|modal|overlay|nav|navbar|navigation|menu|breadcrumbs?|sidebar|footer|masthead|header|comments?"
    r"|commentlist|disqus|respond|replies|share|sharing|social|related|recommended|newsletter|subscribe|signup|login"
    r"|pagination|pager|toolbar|skip-link)(?:[-_][\w-]+)?(?=\s|$)",
    re.I,
)
#: Page builders also name their main content so.
NAMED_WIDGET = re.compile(r"(?:^|[\s_-])widget(?=[\s_-]|$)", re.I)
#: Names of parts in which an article is not the page's own: reader comments and teasers.
NAMED_OTHERS = re.compile(
    r"(?:^|[\s_-])(?:comments?|commentlist|disqus|respond|replies|related|recommended)(?=[\s_-]|$)", re.I
)
#: Reasons to leave text out that give way to main content further in, and to any other reason.
WEAK = frozenset(("", "form", "named", "others"))
#: Children that a start tag ends when they are still open.
ENDS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("tr", "td", "th"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "option": ("option",),
}


class _Lines(HTMLParser):
    """Collects ``(text, tags, link characters, region)`` for each block of text.

    With ``all_named``, class names leave nothing out, and main content counts wherever it
    stands: for pages that would be empty otherwise.
    """

    def __init__(self, all_named: bool = False) -> None:
        super().__init__(convert_charrefs=True)
        self.all_named = all_named
        self.lines: list[tuple[str, int, int, int]] = []
        self.open: list[tuple[str, str, int]] = []  # tag, why its text is left out, region
        self.why, self.region, self.regions = "", 0, 0
        self.parts: list[str] = []
        self.tags = self.linked = self.links = self.headings = 0

    def end_line(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                block = next((tag for tag, _, _ in reversed(self.open) if tag not in INLINE), "")
                # a paragraph that is one link is text, not a menu
                self.lines.append((text, self.tags, 0 if block == "p" else self.linked, self.region))
                self.tags = 0
            self.parts, self.linked = [], 0

    def close_down_to(self, at: int) -> None:
        for tag, _, _ in self.open[at:]:
            self.links -= tag == "a"
            self.headings -= tag in HEADINGS
        del self.open[at:]
        _, self.why, self.region = self.open[-1] if self.open else ("", "", 0)

    def close_open(self, tags: tuple[str, ...], within: frozenset[str]) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                return self.close_down_to(at)
            if self.open[at][0] in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
            if self.open and self.open[-1][0] == "head" and tag not in HEAD:
                self.close_down_to(len(self.open) - 1)
            self.close_open(("p",), SECTIONS)
            if tag in ENDS:
                self.close_open(ENDS[tag], LISTS)
        if tag in VOID:
            return
        why, region, role = self.why, self.region, ""
        main = tag in ("article", "main")
        if attrs and tag not in ("html", "body"):
            named = dict(attrs)
            role = (named.get("role") or "").lower()
            main = main or role in ("main", "article")
            if "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in (named.get("style") or "").replace(" ", ""):
                why = "hidden" if why in WEAK else why
            elif not main:
                names = f"{named.get('class') or ''} {named.get('id') or ''}"
                if role in ROLES_LEFT_OUT:
                    why = "role" if why in WEAK else why
                elif tag not in HEADINGS and not self.all_named and (NAMED_LEFT_OUT.search(names) or not region and NAMED_WIDGET.search(names)):
                    why = "others" if why in WEAK and NAMED_OTHERS.search(names) else why or "named"
        if main:
            # some sites wrap the whole page in one form, or name a wrapper after the sidebar beside the content
            if why in ("form", "named") or why == "others" and "main" in (tag, role) or self.all_named and why != "hidden":
                why = ""
            if not region and not why:
                self.regions += 1
                region = self.regions
        elif tag == "header":
            why = "title" if region and not why else "header" if why in WEAK else why
        elif tag in LEFT_OUT:
            why = tag if why in ("", "title") or why in WEAK and tag != "form" else why
        elif tag in INLINE and tag != "a" and why == self.why:
            return
        self.open.append((tag, why, region))
        self.links += tag == "a"
        self.headings += tag in HEADINGS
        self.why, self.region = why, region

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        else:  # the slash means nothing on other elements, but drawings use it
            self.tags += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                return self.close_down_to(at)
            if tag in INLINE and self.open[at][0] not in INLINE:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if not self.why or self.why == "title" and self.headings:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def unknown_decl(self, data: str) -> None:
        return None


SECTIONS = frozenset("article main section div body td th li blockquote table form aside nav header footer".split())
LISTS = frozenset("ul ol dl table menu body article main".split())


def _smoothed(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Weighted means of neighbours; weights fall off as a Gaussian, and edges use the lines there are."""
    reach = max(1, round(2 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    share = np.convolve(np.ones(len(ratios)), kernel)[reach:-reach]
    return np.convolve(ratios, kernel)[reach:-reach] / share


def _read(html: str, all_named: bool = False) -> _Lines:
    page = _Lines(all_named)
    try:
        page.feed(html)
        page.close()
    except AssertionError:  # a malformed declaration stops the parser; what follows it is read as text
        page = _Lines(all_named)
        page.feed(re.sub(r"<!\[?[^>]*>?", " ", html))
        page.close()
    page.end_line()
    return page


def main_text(html: str | None, sigma: float = 1.0, threshold: float = 1.0) -> str:
    """The main text of one page: blocks in page order, joined by one space.

    ``threshold`` is a multiple of the standard deviation of the smoothed ratios.
    """
    if not html:
        return ""
    page = _read(html)
    if not page.lines:
        page = _read(html, all_named=True)
    if not page.lines:
        return ""
    ratios = np.array([len(text) / max(1, tags) for text, tags, _, _ in page.lines])
    smooth = _smoothed(ratios, sigma)
    core = smooth >= min(threshold * smooth.std(), smooth.max())
    if page.regions and any(region for *_, region in page.lines):
        chosen, sizes = set(), Counter()
        for on, (text, _, linked, region) in zip(core, page.lines, strict=True):
            sizes[region] += len(text) - 2 * linked
            if on:
                chosen.add(region)
        chosen |= {region for region, size in sizes.items() if size >= 0}  # not mostly links
        return " ".join(text for text, _, _, region in page.lines if region and region in chosen)
    return " ".join(
        text for on, (text, _, linked, _) in zip(core, page.lines, strict=True) if on or 2 * linked <= len(text)
    )


def with_main_text(pages: DataFrame, html: str = "html", to: str = "text", sigma: float = 1.0, threshold: float = 1.0) -> DataFrame:
    """Pages with their main text in column ``to`` in place of the html."""
    kept = [f for f in pages.schema.fields if f.name not in (html, to)]
    schema = T.StructType([*kept, T.StructField(to, T.StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py(), sigma, threshold) for x in batch.column(len(kept))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], pa.array(texts, pa.string())], schema.names)

    narrow = pages.select(*(F.col(f"`{f.name}`") for f in kept), F.col(f"`{html}`").cast("string").alias("html"))
    return narrow.mapInArrow(read, schema)
