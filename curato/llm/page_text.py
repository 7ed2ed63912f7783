"""Main text of web pages by minimum cut.

A page becomes a list of text blocks.  A classifier gives each block a cost for
being kept and a cost for being dropped; blocks that follow each other or share a
parent element pay for being treated differently.  The cheapest labelling is a
minimum cut between "content" and "boilerplate", found exactly by maximum flow.

The costs join two kinds of evidence.  Markup that says what a region is for
(``article``, ``nav``, a class named ``comments``) has fixed log-odds.  Inside an
article such a name may also be that of a topic (``<section id="discussion">``), so
long prose without links outweighs it.  How the
text looks (links, length, punctuation) has weights learnt from the pages whose
markup does say so, and decides on pages whose markup says nothing.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.llm.storage import hashed_sample

# Elements whose text is never shown, or belongs to a control.
HIDDEN = frozenset("script style noscript template head title svg math iframe object canvas audio video map"
                   " button select option optgroup datalist textarea label legend".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset"
                   " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre"
                   " search section summary table tbody td tfoot th thead tr ul".split())
# An opening tag ends an open element of the second list unless one of the third lies between them.
_LISTS, _TABLES = frozenset(("ul", "ol", "menu", "dir")), frozenset(("table",))
IMPLIED_ENDS = {"li": (frozenset(("li",)), _LISTS), "dt": (frozenset(("dt", "dd")), frozenset(("dl",))),
                "dd": (frozenset(("dt", "dd")), frozenset(("dl",))), "tr": (frozenset(("tr",)), _TABLES),
                "td": (frozenset(("td", "th")), _TABLES), "th": (frozenset(("td", "th")), _TABLES),
                "option": (frozenset(("option",)), frozenset(("select",)))}
CONTENT_TAGS = frozenset(("article", "main"))
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog search".split())
# Words in class, id and role that tell what an element is for.
CONTENT_NAMES = frozenset("article content main story entry post body text".split())
BOILERPLATE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary consent"
    " contentinfo cookie cookies copyright dialog disclaimer footer form gdpr header login menu modal nav navbar"
    " navigation newsletter notice notices notification pagination popup promo promotion related search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
COMMENT_NAMES = frozenset("comment comments commentlist disqus discussion replies reply respond".split())

# Names that say what a page has, or what kind of page it is, not what the element is for.
ABOUT_THE_PAGE = re.compile(r"\b(?:has|with|without|no)(?:[-_]|(?=[A-Z]))\S+|\S+[-_](?:page|layout|template)\b")

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Regions besides 1 (content), 0 (unknown) and -1 (boilerplate): a part of the content whose name speaks against it,
# and a heading there, which goes with the text around it.
DOUBTFUL, DOUBTFUL_HEADING = 2, 3

MARKUP = 4.0  # log-odds of what the markup says
PROSE = 200  # characters without links that outweigh a name inside the content
LOOKS = 2.0  # log-odds that the looks of a text reach at most
FOLLOWING, SIBLINGS = 0.4, 0.8  # costs of treating neighbours differently
SAMPLE_PAGES = 2000
# Used until pages with telling markup are seen: links speak against content, length and sentences for it.
DEFAULT_WEIGHTS = np.array([0.0, -3.0, 1.0, 1.0, 0.0])


class _Blocks(HTMLParser):
    """Collects text blocks with the region and parent they lie in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        # Tag, region, in comments, hidden, number, and where the block lies that encloses it or is it.
        self.open = [("", 0, False, False, 0, 0)]
        self.count = 0
        self.blocks, self.parts, self.linked, self.links = [], [], 0, 0

    def finish_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.open[-1][5]
            parent, above = self.open[at], self.open[self.open[max(0, at - 1)][5]]
            region = -1 if parent[2] else parent[1]
            if region == DOUBTFUL and parent[0] in HEADINGS:
                region = DOUBTFUL_HEADING
            self.blocks.append((text, region, above[4], self.linked / max(1, sum(map(len, self.parts)))))
        self.parts, self.linked = [], 0

    def close_until(self, at: int) -> None:
        for tag, *_ in self.open[at:]:
            self.links -= tag == "a"
        del self.open[at:]

    def end_implied(self, tags: frozenset, barriers: frozenset) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                return self.close_until(at)
            if self.open[at][0] in barriers:
                return None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in BLOCKS:
            self.finish_block()
            if self.open[self.open[-1][5]][0] == "p":
                self.close_until(self.open[-1][5])
        if tag in IMPLIED_ENDS:
            self.end_implied(*IMPLIED_ENDS[tag])
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        around, region, comments, hidden, _, block = self.open[-1]
        # Some sites put each page into one form.
        whole_page = tag in ("html", "body") or tag == "form" and around in ("", "html", "body")
        if attrs and not whole_page and tag != "a":
            values = dict(attrs)
            names = set(re.findall(r"[a-z]+", " ".join(
                re.sub(r"(?<=[a-z])(?=[A-Z])", " ", ABOUT_THE_PAGE.sub(" ", values.get(k) or ""))
                for k in ("class", "id", "role")).lower()))
            # A heading's id repeats its words, and does not tell what it is for.
            names = names if tag not in HEADINGS else frozenset()
            hidden = hidden or "hidden" in values or values.get("aria-hidden") == "true" or \
                "display:none" in (values.get("style") or "").replace(" ", "").lower()
        else:
            names = frozenset()
        inside = region in (1, DOUBTFUL)
        comments = comments or not inside and tag != "main" and bool(names & COMMENT_NAMES)
        if tag in BOILERPLATE_TAGS and not whole_page or tag == "header" and not inside:
            region = -1
        elif tag != "main" and names & (BOILERPLATE_NAMES | COMMENT_NAMES):
            region = DOUBTFUL if inside or tag == "article" else -1
        elif tag in CONTENT_TAGS and region != DOUBTFUL or names & CONTENT_NAMES and region == 0:
            region = 1
        self.count += 1
        self.links += tag == "a"
        block = len(self.open) if tag in BLOCKS else block
        self.open.append((tag, region, comments, hidden or tag in HIDDEN, self.count, block))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.finish_block()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                return self.close_until(at)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Outside of XML, ``<![`` begins a comment that ends with the next ``>``."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else len(self.rawdata)

    def handle_data(self, data: str) -> None:
        if not self.open[-1][3]:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def text_blocks(html: str | None) -> list[tuple[str, int, int, float]]:
    """Blocks in page order: text, region (see ``DOUBTFUL``), group and share of linked text."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish_block()
    return parser.blocks


def looks(blocks: list[tuple[str, int, int, float]]) -> np.ndarray:
    """Features of the text alone, with a constant."""
    return np.array([(1.0, linked, min(len(text), 400) / 200 - 1, float(text[-1] in ".!?…\"'»”"),
                      float(any(c in text for c in "©|·»")))
                     for text, _, _, linked in blocks]).reshape(-1, len(DEFAULT_WEIGHTS))


def minimum_cut(lean: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Cheapest labelling: node i pays ``|lean[i]|`` against its sign, an edge its weight when its ends differ.

    A node that leans further than all its edges together can pull keeps its
    side; it is fixed first, and its edges become part of its neighbours'
    leaning.  Maximum flow decides on the rest.
    """
    lean, near = list(lean), [{} for _ in lean]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0) + weight
    side: list[bool | None] = [None] * len(lean)
    queue = deque(range(len(lean)))
    while queue:
        i = queue.popleft()
        if side[i] is None and abs(lean[i]) >= sum(near[i].values()):
            side[i] = lean[i] >= 0
            for j, weight in near[i].items():
                del near[j][i]
                lean[j] += weight if side[i] else -weight
                queue.append(j)
            near[i] = {}
    source = {i: lean[i] for i in range(len(lean)) if side[i] is None and lean[i] > 0}
    sink = {i: -lean[i] for i in range(len(lean)) if side[i] is None and lean[i] < 0}
    reached = _saturate(near, source, sink)
    return [i in reached if s is None else s for i, s in enumerate(side)]


def _saturate(near: list[dict[int, float]], source: dict[int, float], sink: dict[int, float]) -> dict[int, int]:
    """Send as much flow as fits from sources to sinks; return the nodes that a source still reaches.

    Each round ranks nodes by their distance from a source and fills all shortest
    ways at once, so that long pages take few rounds.
    """
    least = 1e-12
    while True:
        level = dict.fromkeys((i for i, left in source.items() if left > least), 0)
        starts, queue = list(level), deque(level)
        while queue:
            i = queue.popleft()
            for j, left in near[i].items():
                if left > least and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if all(sink.get(i, 0) <= least for i in level):
            return level
        ways = {i: list(near[i]) for i in level}
        for start in starts:
            path = [start]
            while path and source[start] > least:
                i = path[-1]
                if sink.get(i, 0) > least:
                    steps = list(zip(path, path[1:]))
                    flow = min(sink[i], source[start], *(near[a][b] for a, b in steps))
                    source[start] -= flow
                    sink[i] -= flow
                    for a, b in steps:
                        near[a][b] -= flow
                        near[b][a] += flow
                    path = [start]
                    continue
                while ways[i] and not (near[i][ways[i][-1]] > least and level.get(ways[i][-1]) == level[i] + 1):
                    ways[i].pop()
                if ways[i]:
                    path.append(ways[i][-1])
                else:
                    path.pop()
                    if path:
                        ways[path[-1]].pop()


def main_text(html: str | None, weights: np.ndarray = DEFAULT_WEIGHTS) -> str:
    """The blocks on the content side of the cut, one a line."""
    blocks = text_blocks(html)
    if not blocks:
        return ""
    regions = np.array([b[1] for b in blocks])
    lean = np.clip(looks(blocks) @ weights, -LOOKS, LOOKS) + MARKUP * regions
    prose = np.array([len(text) * (1 - linked) for text, _, _, linked in blocks])
    lean = np.where(regions == DOUBTFUL, MARKUP * np.minimum(prose / PROSE - 1, 1), lean)
    lean[regions == DOUBTFUL_HEADING] = 0
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, (_, _, group, _) in enumerate(blocks):
        if i:
            edges[i - 1, i] = FOLLOWING
        if group in last:
            edges[last[group], i] = edges.get((last[group], i), 0) + SIBLINGS
        last[group] = i
    return "\n".join(b[0] for b, keep in zip(blocks, minimum_cut(lean.tolist(), edges)) if keep)


def learn_looks(pages: DataFrame, html_column: str = "html") -> np.ndarray:
    """Weights of the looks of a text, from blocks whose markup says what they are."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(b[1], *x) for html in batch[0] if (blocks := text_blocks(html.as_py()))
                    for b, x in zip(blocks, looks(blocks).tolist()) if abs(b[1]) == 1]
            yield pa.RecordBatch.from_arrays([pa.array(rows, type=pa.list_(pa.float64()))], names=["row"])
    rows = pages.select(html_column).mapInArrow(describe, "row array<double>").toArrow()["row"].to_pylist()
    weights = DEFAULT_WEIGHTS.copy()
    if not rows:
        return weights
    table = np.array(rows)
    truth, x = table[:, 0] > 0, table[:, 1:]
    balance = np.where(truth, 0.5 / max(1, truth.sum()), 0.5 / max(1, (~truth).sum()))
    for _ in range(300):  # gradient descent that shrinks towards the defaults
        chance = 1 / (1 + np.exp(-x @ weights))
        weights -= 0.5 * (((chance - truth) * balance) @ x + 0.01 * (weights - DEFAULT_WEIGHTS))
    return weights


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html", sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """The main text of every page: white space collapsed, one block a line.

    Weights are learnt from about ``sample_pages`` pages.  Null and empty pages,
    and pages without content, have an empty text.  Repeated rows stay; other
    columns are ignored.  Returns the id, the URL and ``text``.
    """
    weights = learn_looks(hashed_sample(pages.where(F.col(html_column).isNotNull()), sample_pages, id_column), html_column)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py(), weights) for html in batch[2]], type=pa.string())
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], texts], names=["id", "url", "text"])

    types = {name: pages.schema[name].dataType.simpleString() for name in (id_column, url_column)}
    return pages.select(id_column, url_column, html_column).mapInArrow(
        extract, f"id {types[id_column]}, url {types[url_column]}, text string") \
        .select(F.col("id").alias(id_column), F.col("url").alias(url_column), "text")
