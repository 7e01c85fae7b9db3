"""Main text of HTML pages by text-to-tag ratio.

A streaming parser turns a page into lines, one per block element. Each line has
a ratio of text outside links to tags. The ratios are smoothed with a Gaussian,
and lines above a threshold mark where the article is. If that is in main elements,
their whole text is returned, else that of all article elements; those with nothing
but links are lists of other pages and don't count. On pages without either, so is all
in the innermost container around the marked lines, short sections and table cells
included. If that is the whole page, parts that hold only links before or after the
marked lines are menus and go.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments count as no text at all, by their element or by a class, id or
role that names them. Inside an article only a whole such name counts, as its own
parts may be about searching or social matters. A header counts as unwanted inside an
article too, also where it holds the title. Elements whose end tag may be left out, such
as list items and table cells, end where the next one begins. A null, empty or text-free page gives an empty string.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcrest.llm import rows

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTAINERS = set("article body div main section td".split())
UNWANTED = set(
    "aside button canvas dialog footer form head header iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
#: Words that name an unwanted part in a class, id or role.
WORDS = (
    r"(ads?|adverts?|advertisement|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|"
    r"cookies?|disqus|footer|header|menu|modal|nav|navbar|navigation|newsletter|notice|popup|promo|related|search|"
    r"share|sharing|sidebar|social|sponsor|sponsored|subscribe|toolbar|widget)"
)
NAMES = re.compile(rf"(?<![a-z]){WORDS}(?![a-z])")
#: The same as a whole name, perhaps with words for a part of a page, as in "related-posts".
PART = r"(area|articles|bar|block|body|box|buttons?|container|content|form|icons|inner|items|links|list|posts?|section|signup|thread|wrapper)"
WHOLE_NAME = re.compile(rf"({PART}[-_]+)*{WORDS}([-_]+({WORDS}|{PART}))*")
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that end where another begins: what a start tag closes, and around what it doesn't look further.
CELLS, ROWS, PARTS = {"td", "th"}, {"td", "th", "tr"}, {"td", "th", "tr", "tbody", "tfoot", "thead"}
ENDS = {
    "li": ({"li"}, {"menu", "ol", "ul"}), "dd": ({"dd", "dt"}, {"dl"}), "dt": ({"dd", "dt"}, {"dl"}),
    "td": (CELLS, {"table"}), "th": (CELLS, {"table"}), "tr": (ROWS, {"table"}),
    "tbody": (PARTS, {"table"}), "tfoot": (PARTS, {"table"}), "thead": (PARTS, {"table"}),
}
#: A wrapper may say what it contains, as in "has-sidebar".
CONTAINS = re.compile(r"(?<![a-z])(has|no|with|without)[-_]\S+")
#: Weights of the lines up to two places away.
GAUSSIAN = np.exp(-0.5 * np.arange(-2, 3) ** 2)
GAUSSIAN /= GAUSSIAN.sum()


def _named_unwanted(tag: str, attrs: list[tuple[str, str | None]], inside: bool) -> bool:
    """Whether class, id or role name an unwanted part; ``inside`` an article, ids are mostly made from titles."""
    values = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role")}
    if inside:
        names = f"{values.get('class', '')} {values.get('role', '')}".split()
        comments = tag == "div" and values.get("id") in ("comments", "disqus_thread")
        return comments or any(WHOLE_NAME.fullmatch(x) for x in names)
    if tag == "article":
        return False
    if tag in HEADINGS:
        values.pop("id", None)
    return bool(values and NAMES.search(CONTAINS.sub("", " ".join(values.values()))))


class Lines(HTMLParser):
    """Collects (text, ratio, container, whether words stand outside links) per line; unwanted lines have no text and ratio 0."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = [("", False, 0)]  # element, unwanted, container
        self.lines: list[tuple[str, float, int, bool]] = []
        self.at: dict[str, list[int]] = defaultdict(list)  # places of the open elements by name
        self.around = {0: 0}  # the next outer container of each
        self.whole_page, self.prose = {0}, False
        self.landmarks: dict[str, set[int]] = {"main": set(), "article": set()}
        self.text: list[str] = []
        self.linked = self.tags = self.containers = 0

    def end_line(self):
        text = " ".join("".join(self.text).split())
        if text or self.tags:
            ratio = max(len(text) - self.linked, 0) / max(self.tags, 1)
            self.lines.append((text, ratio, self.open[-1][2], self.prose))
        self.text, self.linked, self.tags, self.prose = [], 0, 0, False

    def innermost(self, tags: set[str]) -> int:
        """The place of the innermost open element of ``tags``; 0 if there is none."""
        return max((self.at[t][-1] for t in tags if self.at[t]), default=0)

    def leave(self, tags: set[str], within: set[str], outermost: bool = False):
        """Close the innermost open element of ``tags`` (or all of them) inside the innermost one of ``within``."""
        limit = self.innermost(within - tags)
        while (k := self.innermost(tags)) > limit:
            for tag, *_ in self.open[k:]:
                self.at[tag].pop()
            del self.open[k:]
            if not outermost:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_line()
            self.leave({"p"}, CONTAINERS)
        if tag in ENDS:
            self.leave(*ENDS[tag], outermost=True)
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        _, unwanted, container = self.open[-1]
        hidden = any(k == "hidden" or (k, v) == ("aria-hidden", "true") for k, v in attrs)
        inside = bool(self.at["article"] or self.at["main"])
        if tag not in ("html", "body", "main"):
            unwanted |= tag in UNWANTED or hidden or _named_unwanted(tag, attrs, inside)
        if tag in CONTAINERS and not inside:
            self.containers += 1
            self.around[self.containers] = container
            container = self.containers
            if tag in self.landmarks and not unwanted:
                self.landmarks[tag].add(container)
            if tag == "body":
                self.whole_page.add(container)
        self.at[tag].append(len(self.open))
        self.open.append((tag, unwanted, container))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        self.leave({tag}, set() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        if not self.open[-1][1]:
            self.text.append(data)
            self.linked += len(data) if self.at["a"] else 0
            self.prose |= not self.at["a"] and any(map(str.isalnum, data))


def _article_lines(parser: Lines, marked: list[int]) -> set[int]:
    """Numbers of the lines in the innermost container around all ``marked`` ones, without menus at the ends of a page."""

    holder = parser.lines[marked[0]][2]
    for i in marked:
        other = parser.lines[i][2]
        while holder != other:  # outer containers have lower numbers
            holder, other = min(holder, other), parser.around[max(holder, other)]
    branch = {holder: holder}  # of each container inside, the outermost one below the holder
    for c in range(holder + 1, parser.containers + 1):
        if parser.around[c] in branch:
            branch[c] = c if parser.around[c] == holder else branch[parser.around[c]]
    inside = {i for i, line in enumerate(parser.lines) if line[2] in branch}
    if holder not in parser.whole_page:
        return inside
    prose = {branch[parser.lines[i][2]] for i in inside if parser.lines[i][3]}
    return {i for i in inside if marked[0] <= i <= marked[-1] or branch[parser.lines[i][2]] in prose}


def main_text(html: str | None) -> str:
    """The article of one page, its blocks in page order on lines of their own."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    if not parser.lines:
        return ""
    texts, ratios, containers, outside = zip(*parser.lines)
    smooth = np.convolve(ratios, GAUSSIAN, "full")[2:-2]
    least = min(smooth.std(), smooth.max() / 2)
    marked = [i for i, text in enumerate(texts) if text and smooth[i] >= least]
    prose = [i for i in marked if outside[i]]
    written = {c for c, words in zip(containers, outside) if words}
    holders = {containers[i] for i in marked}
    landmark = next((found for found in parser.landmarks.values() if found & holders), None)
    if landmark is None and prose:
        wanted = _article_lines(parser, prose)
    else:
        holders = landmark & (written or holders) if landmark else holders
        wanted = {i for i, c in enumerate(containers) if c in holders}
    return "\n".join(text for i, text in enumerate(texts) if text and i in wanted)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` (page_id, url and ``html_col``) with the main text and its length in code points."""

    def run(batches):
        for batch in batches:
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", F.col(html_col).alias("html")).mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract(rows.table(spark, folder, "pages"))
