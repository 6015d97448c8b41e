"""Main text of web pages, by text-to-tag ratios of their lines."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that end a line of text.
BLOCKS = frozenset("""address article aside blockquote body br caption dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main nav ol option p pre section select summary
    table tbody td tfoot th thead title tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold a region of a page.
REGIONS = frozenset("article body div main section table td".split())
#: Elements inside which a paragraph or list item doesn't end one outside.
ENCLOSING = REGIONS | {"ul", "ol"}
#: Elements whose text never belongs to an article.
CLUTTER = frozenset("""aside button dialog footer form head iframe nav noscript object script select style svg template
    textarea title""".split())
#: Words in class, id or role that mark menus, adverts, notices, comments and the like.
CLUTTER_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie
    cookies consent disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices popup promo
    promoted related share sharing sidebar social sponsor sponsored subscribe widget""".split())
SPREAD = 1.0  # lines, of the Gaussian that smooths the ratios
SENTENCE = re.compile(r"""[.?!…。！？؟।]["'”’»)\]]*$""")


class _Lines(HTMLParser):
    """Collects lines of text with their tags and the open regions they stand in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: tag, clutter, region, whether in an article, and the suspect element around them (or -1).
        self.open: list[tuple[str, bool, int, bool, int]] = []
        self.places: dict[str, list[int]] = {}  # where in ``open`` each tag stands; "" for those that enclose paragraphs
        self.regions = [("", -1)]  # tag and enclosing region
        self.lines: list[tuple[str, int, int, int]] = []  # text, tags, region, suspect
        self.suspects: list[list[int]] = []  # characters, and those of links
        self.text: list[str] = []
        self.tags = 0
        self.linked = False
        self.letters = False  # whether the line has any outside of links
        self.plain: list[bool] = []  # the same of each line before
        self.prose: list[bool] = []  # of each line: a sentence ends it, and no link starts in it

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, _, region, _, suspect = self.open[-1] if self.open else ("", False, 0, False, -1)
            self.lines.append((text, self.tags, region, suspect))
            self.prose.append(not self.linked and bool(SENTENCE.search(text)))
            self.plain.append(self.letters)
        self.text, self.tags, self.linked, self.letters = [], 0, False, False

    def close_to(self, at: int) -> None:
        for tag, *_ in self.open[at:]:
            self.places[tag].pop()
            if tag in ENCLOSING:
                self.places[""].pop()
        del self.open[at:]

    def last(self, tag: str) -> int:
        return (self.places.get(tag) or [-1])[-1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            if tag in ("p", "li", "option") and self.last(tag) > self.last(""):  # an open one ends here
                self.close_to(self.last(tag))
        self.tags += 1
        self.linked |= tag == "a"
        if tag in VOID:
            return
        _, clutter, region, article, suspect = self.open[-1] if self.open else ("", False, 0, False, -1)
        clutter = clutter or tag in CLUTTER or tag == "header" and not article
        names = " ".join([v for k, v in attrs if k in ("class", "id", "role") and v]).lower()
        if names and not clutter and tag not in ("html", "body", "article", "main"):
            if not CLUTTER_NAMES.isdisjoint(names.split() if article else re.split(r"[^a-z]+", names)):
                clutter = tag != "header" or not article
            elif article and suspect < 0 and not CLUTTER_NAMES.isdisjoint(re.split(r"[^a-z]+", names)):
                suspect = len(self.suspects)
                self.suspects.append([0, 0])
        if tag in REGIONS:
            self.regions.append((tag, region))
            region = len(self.regions) - 1
        for name in (tag, "") if tag in ENCLOSING else (tag,):
            self.places.setdefault(name, []).append(len(self.open))
        self.open.append((tag, clutter, region, article or tag in ("article", "main"), suspect))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        self.tags += 1
        if self.last(tag) >= 0:
            self.close_to(self.last(tag))

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.text.append(data)
        link = self.last("a") >= 0
        self.letters = self.letters or not link and any(map(str.isalnum, data))
        if self.open and self.open[-1][4] >= 0:
            counts = self.suspects[self.open[-1][4]]
            counts[0] += len(data)
            counts[1] += len(data) * link


def main_text(html: str) -> str:
    """The article of a page: one line of text for each block; empty if there is none.

    Each line's ratio of characters to tags is smoothed over its neighbours.
    Lines above the mean less one standard deviation, or half the mean, are
    taken for content, and so are sentences without links, however short: a lead
    or an ending may stand in an element of its own. Lines of links alone are not. An article or main element that
    holds most of the content gives the text, whatever notices stand elsewhere. Without
    one, the smallest region of the page that holds all of the content does. Inside it
    nothing is dropped but clutter: menus, adverts, forms, scripts, comments. In an article
    an element counts as clutter by its whole name, or if a part of its name says so and
    links make up half of its text. A page of links alone has no article.
    """
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.flush()
    lines, regions = parser.lines, parser.regions
    if not any(parser.plain):
        return ""
    ratio = np.array([len(text) / (tags + 1) for text, tags, *_ in lines])
    reach = math.ceil(3 * SPREAD)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SPREAD) ** 2)
    smooth = np.convolve(np.pad(ratio, reach, mode="edge"), kernel / kernel.sum(), "valid")
    chosen = smooth >= min(smooth.mean() / 2, max(smooth.mean() - smooth.std(), 0))
    chosen = (chosen | np.array(parser.prose)) & np.array(parser.plain)
    # Regions are numbered from the outside in, so each one's content can be handed on from the last to the first.
    held = np.zeros(len(regions))
    for (text, _, region, _), content in zip(lines, chosen):
        held[region] += len(text) * content
    for region in range(len(regions) - 1, 0, -1):
        held[regions[region][1]] += held[region]
    articles = [r for r, (tag, _) in enumerate(regions) if tag in ("article", "main") and 2 * held[r] >= held[0]]
    best = articles[-1] if articles else int(np.flatnonzero(held == held[0])[-1])
    inside = np.zeros(len(regions), bool)
    inside[best] = True
    for region in range(best + 1, len(regions)):
        inside[region] = inside[regions[region][1]]
    links = [2 * linked >= total for total, linked in parser.suspects]
    return "\n".join(text for text, _, region, suspect in lines if inside[region] and not (suspect >= 0 and links[suspect]))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py() or "") for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: (page_id, url, text, n_chars).

    A null or empty page, or one without an article, has an empty text. Broken
    markup is read as far as it goes. Repeated rows stay.
    """
    return (pages.select(F.col("page_id").cast("long"), "url", "html")
            .mapInArrow(_extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
