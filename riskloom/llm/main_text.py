"""Main text extraction from web pages using tag-path ratios.

Within a page, article blocks share a few tag paths with long, punctuated text, while menus and notices have paths with
little text per block. Character and punctuation counts are aggregated per path, smoothed over related paths, combined
into one score and thresholded at a fraction of the page's maximum. Based on Wu et al., "Web news extraction via path
ratios" (2013).

Markup signals (tags, classes, ids and roles) only act as a prior on the ratios and never exclude a path. Sufficiently
long, punctuated prose outweighs a misleading name, and unmarked boilerplate is dropped because it has too little text.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from math import inf, sqrt
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.llm.arrays import slice_batches

# HTML elements grouped by their role in a page.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
UNSEEN = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea "
    "title video".split()
)
CONTAINERS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
TEXT_BLOCKS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr legend li ol p pre summary table tbody td "
    "tfoot th thead tr ul".split()
)
BLOCKS = CONTAINERS | TEXT_BLOCKS
PAGE_FRAME = frozenset(("html", "head", "body"))
# Maps a start tag to the open elements it implicitly closes, because their end tags are optional.
ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
ENDS |= dict.fromkeys(("tr", "tbody", "tfoot"), {"td", "th", "tr"})

HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Input that the parser would fail on or treat as text: a byte order mark, a truncated tag at the end of the page, and
# a numeric character reference far outside the Unicode range.
UNREADABLE = re.compile(r"\A\ufeff|<[A-Za-z/!][^<>]*\Z|&#[0-9]{100,};?")
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An element's classes, id and roles, each tokenized into a set of words.
Names = frozenset[frozenset[str]]

PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
# Tags, and keywords in a class, id or role, that mark article content or boilerplate.
ARTICLE_TAGS = frozenset(("article", "main"))
SURROUND_TAGS = frozenset(("aside", "dialog", "footer", "menu", "nav"))
HEADER_WORDS = frozenset(("header", "masthead"))
SURROUND_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright footer menu modal nav navbar navigation newsletter notice pagination popup "
    "promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
# Words ignored in keyword matching, as in "ad-slot". Next to any other word ("market-share"), a keyword is only a hint.
FILLER_WORDS = frozenset(
    "area articles bar block bottom box button buttons container form global inline inner item left link links list "
    "main page panel post posts primary reader right section site slot top unit user wrap wrapper".split()
)
# Words that cancel a hint because the name describes a wrapper or an article, as in "has-sidebar" or "tag-social".
QUALIFIERS = frozenset(("category", "has", "layout", "no", "tag", "with", "without"))


def _parse_attribute_names(attributes: str) -> Names:
    return frozenset(
        frozenset(map(str.lower, NAME_WORD.findall(name)))
        for name in attributes.split()
    )


def _matches_keywords(names: Names, keywords: frozenset[str]) -> bool:
    return any(name & keywords and not name - keywords - FILLER_WORDS for name in names)


def _has_keyword_hint(names: Names, keywords: frozenset[str]) -> bool:
    return any(name & keywords and not name & QUALIFIERS for name in names)


# Parsing a page into text blocks, each with its root-to-leaf tag path


class PathElement(NamedTuple):
    """The last element of a tag path: its parent path id, tag and names."""

    parent: int
    tag: str
    names: Names


class TextNode(NamedTuple):
    """Contiguous text within one block and one path, with its original whitespace."""

    block: int
    path: int
    text: str
    link_chars: int


@dataclass
class Page:
    """Distinct tag paths (indexed by path id, parents before children) and text nodes in document order."""

    paths: list[PathElement] = field(
        default_factory=lambda: [PathElement(0, "body", frozenset())]
    )
    nodes: list[TextNode] = field(default_factory=list)


class _OpenElement(NamedTuple):
    """An open element. ``hidden`` suppresses its text, and ``opaque`` stops its descendants from starting blocks."""

    tag: str
    path: int
    block_depth: int
    hidden: bool = False
    opaque: bool = False
    linked: bool = False


class _BlockParser(HTMLParser):
    """HTML parser that tracks the stack of open elements and tolerates missing or unmatched end tags.

    An inline element extends a path only if it has a boilerplate name, so emphasis and links never split a sentence.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.page = Page()
        self._numbers: dict[PathElement, int] = {}
        self._open = [_OpenElement("body", 0, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._block = self._path = self._link_chars = 0
        self._after_break = False

    def _end_node(self) -> None:
        if self._parts:
            self.page.nodes.append(
                TextNode(
                    self._block, self._path, "".join(self._parts), self._link_chars
                )
            )
            self._parts, self._link_chars = [], 0

    def end_block(self) -> None:
        self._end_node()
        self._block += 1

    def _close(self, tag: str) -> None:
        while self._depths[tag]:
            if self._open[-1].tag in BLOCKS and not self._open[-1].hidden:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._depths[closed_tag].pop()
            if closed_tag == tag:
                return

    def _innermost_block(self) -> str:
        return self._open[self._open[-1].block_depth].tag

    def _extend_path(self, tag: str, attributes: dict[str, str | None]) -> int:
        names = _parse_attribute_names(
            " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        )
        # Inside code, names such as "comment" are only for syntax highlighting.
        if tag not in BLOCKS and (
            self._depths["pre"]
            or self._depths["code"]
            or not _matches_keywords(names, SURROUND_WORDS)
        ):
            return self._open[-1].path
        element = PathElement(self._open[-1].path, tag, names)
        if element not in self._numbers:
            self._numbers[element] = len(self.page.paths)
            self.page.paths.append(element)
        return self._numbers[element]

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCKS and not self._open[-1].opaque
        if is_block:
            self.end_block()
            while (
                (inner_tag := self._innermost_block()) == "p"
                or inner_tag in HEADINGS
                or inner_tag in ENDS.get(tag, ())
            ):
                self._close(inner_tag)
        elif tag == "br" and not self._open[-1].hidden:
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
        if tag in VOID or tag in PAGE_FRAME:
            return
        attributes, parent = dict(attrs), self._open[-1]
        opaque = parent.opaque or tag in UNSEEN
        hidden = (
            opaque
            or "hidden" in attributes
            or bool(HIDING_STYLE.search(attributes.get("style") or ""))
        )
        linked = parent.linked or (tag == "a" and "href" in attributes)
        path_and_depth = (
            self._extend_path(tag, attributes),
            len(self._open) if is_block else parent.block_depth,
        )
        self._depths[tag].append(len(self._open))
        self._open.append(
            _OpenElement(tag, *path_and_depth, parent.hidden or hidden, opaque, linked)
        )

    def handle_endtag(self, tag: str) -> None:
        # A link is the only inline element whose end tag may close blocks opened inside it.
        if self._depths[tag] and (
            tag in BLOCKS
            or tag == "a"
            or self._depths[tag][-1] > self._open[-1].block_depth
        ):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            if self._open[-1].path != self._path:
                self._end_node()
                self._path = self._open[-1].path
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._open[-1].linked else 0
            self._after_break = self._after_break and data.isspace()


def parse_page(html: str) -> Page:
    """Parse a page's visible text into blocks, decoding character references.

    A single ``<br>`` is treated as whitespace, and two in a row end a block.
    """
    parser = _BlockParser()
    parser.feed(UNREADABLE.sub("", html))
    parser.close()
    parser.end_block()
    return parser.page


# Path scoring


@dataclass(frozen=True)
class PathScoringConfig:
    """Parameters for scoring tag paths.

    Attributes:
        node_power: A ratio is a path's total divided by its node count raised to this power. With a value just below
            1, many paragraphs outweigh one long notice, while many short fragments still score low.
        upwards, downwards: The fractions of a ratio propagated out of and into a container. The latter is below the
            threshold, so a container needs some text of its own.
        within: The fraction propagated through any other element. Inside an article it also applies out of containers,
            so that a title above a nested body is retained, and into sections and unnamed containers.
        tag_prior, name_prior, hint_prior: The weight of text marked as boilerplate by a tag, a full name match or a
            partial name match. The minimum along a path applies; priors are not multiplied.
        outside_prior: The weight of text outside the article, on a page that marks one.
        link_weight, article_link_weight: The weight of link text outside and inside an article.
        threshold, min_score: A path is retained if its score exceeds both ``threshold`` times the page's maximum score
            and ``min_score``.
    """

    node_power: float = 0.75
    upwards: float = 0.5
    downwards: float = 0.22
    within: float = 0.96
    tag_prior: float = 0.001
    name_prior: float = 0.02
    hint_prior: float = 0.6
    outside_prior: float = 0.1
    link_weight: float = 0.1
    article_link_weight: float = 0.7
    threshold: float = 0.3
    min_score: float = 0.5


class PathTotals(NamedTuple):
    """Per-path counts of text nodes, characters, link characters and punctuation marks."""

    nodes: list[int]
    chars: list[int]
    link_chars: list[int]
    marks: list[int]


def compute_path_totals(page: Page) -> PathTotals:
    totals = PathTotals(*([0] * len(page.paths) for _ in PathTotals._fields))
    for _, path_id, raw_text, link_chars in page.nodes:
        if text := " ".join(raw_text.split()):
            totals.nodes[path_id] += 1
            totals.chars[path_id] += len(text)
            totals.link_chars[path_id] += min(link_chars, len(text))
            totals.marks[path_id] += len(PUNCTUATION.findall(text))
    return totals


class PathWeights(NamedTuple):
    """Markup-derived weights for a path: its ``prior`` and the propagation factors through its last element."""

    prior: float
    in_article: bool
    up: float
    down: float


def _element_prior(
    step: PathElement,
    in_article: bool,
    wraps_content: bool,
    settings: PathScoringConfig,
) -> float:
    """Return an element's prior weight based on its tag and names.

    A header inside an article counts as content. On a content wrapper, a form tag is ignored and a name from
    ``SURROUND_WORDS`` is only a hint.
    """
    if step.tag in SURROUND_TAGS or (step.tag == "header" and not in_article):
        return settings.tag_prior
    if _matches_keywords(step.names, HEADER_WORDS) and not in_article:
        return settings.name_prior
    if (
        step.tag == "form" or _matches_keywords(step.names, SURROUND_WORDS)
    ) and not wraps_content:
        return settings.name_prior
    return settings.hint_prior if _has_keyword_hint(step.names, SURROUND_WORDS) else 1.0


def compute_path_weights(
    page: Page, totals: PathTotals, settings: PathScoringConfig
) -> list[PathWeights]:
    """Compute the prior and propagation factors for each path.

    An element is a content wrapper if it contains the title or, when no article is marked, nearly all non-link text.
    """
    has_article = any(element.tag in ARTICLE_TAGS for element in page.paths)
    has_title = [element.tag in ("h1", "main") for element in page.paths]
    non_link_chars = [
        chars - link_chars for chars, link_chars in zip(totals.chars, totals.link_chars)
    ]
    for path_id in reversed(range(1, len(page.paths))):
        has_title[page.paths[path_id].parent] |= has_title[path_id]
        non_link_chars[page.paths[path_id].parent] += non_link_chars[path_id]
    wrapper_threshold = (
        inf if has_article else (1 - settings.name_prior) * non_link_chars[0]
    )
    wraps_content = [
        contains_title or chars > wrapper_threshold
        for contains_title, chars in zip(has_title, non_link_chars)
    ]
    outside_prior = settings.outside_prior if has_article else 1.0
    min_priors = [1.0]
    path_weights = [PathWeights(outside_prior, False, 1.0, 1.0)]
    for element, is_wrapper in zip(page.paths[1:], wraps_content[1:]):
        parent_in_article = path_weights[element.parent].in_article
        in_article = parent_in_article or element.tag in ARTICLE_TAGS
        prior = _element_prior(element, parent_in_article, is_wrapper, settings)
        min_priors.append(min(prior, min_priors[element.parent]))
        is_section = parent_in_article and (
            element.tag in ("section", "header")
            or not (element.names or element.tag in ARTICLE_TAGS)
        )
        is_boundary = element.tag in CONTAINERS and not is_section
        up = (
            settings.upwards
            if is_boundary and not (parent_in_article and element.tag != "article")
            else settings.within
        )
        down = settings.downwards if is_boundary else settings.within
        if in_article and not parent_in_article:
            up *= outside_prior
        path_weights.append(
            PathWeights(
                min_priors[-1] * (1.0 if in_article else outside_prior),
                in_article,
                up,
                down * prior,
            )
        )
    return path_weights


def smooth(
    page: Page, standings: list[PathWeights], ratios: list[float]
) -> list[float]:
    """For each path, sum the ratios of all paths, weighted by the product of the propagation factors between them."""
    smoothed = list(ratios)
    edges = list(enumerate(zip(page.paths, standings)))[1:]
    for path_id, (element, weights) in reversed(edges):
        smoothed[element.parent] += smoothed[path_id] * weights.up
    for path_id, (element, weights) in edges:
        smoothed[path_id] += (
            smoothed[element.parent] - smoothed[path_id] * weights.up
        ) * weights.down
    return smoothed


def score_paths(page: Page, settings: PathScoringConfig) -> list[float]:
    """Score each path by the geometric mean of its smoothed length and punctuation ratios.

    Scores are penalised for link density, and paths without text score zero.
    """
    totals = compute_path_totals(page)
    path_weights = compute_path_weights(page, totals, settings)
    link_factors, scales = [], []
    for node_count, chars, link_chars, weights in zip(
        totals.nodes, totals.chars, totals.link_chars, path_weights
    ):
        link_weight = (
            settings.article_link_weight if weights.in_article else settings.link_weight
        )
        link_factors.append(
            1 - (1 - link_weight) * link_chars / chars if node_count else 0.0
        )
        scales.append(
            weights.prior * link_factors[-1] / max(node_count, 1) ** settings.node_power
        )
    length_ratios = smooth(
        page,
        path_weights,
        [scale * chars for scale, chars in zip(scales, totals.chars)],
    )
    punct_ratios = smooth(
        page,
        path_weights,
        [scale * (marks + 1) for scale, marks in zip(scales, totals.marks)],
    )
    return [
        factor * sqrt(length * punct)
        for factor, length, punct in zip(link_factors, length_ratios, punct_ratios)
    ]


def main_text(
    html: str | None, settings: PathScoringConfig = PathScoringConfig()
) -> str:
    """Return the text of a page's content paths in document order, one block per line."""
    page = parse_page(html or "")
    scores = score_paths(page, settings)
    cutoff = max(settings.threshold * max(scores), settings.min_score)
    blocks = groupby(
        (node for node in page.nodes if scores[node.path] > cutoff), attrgetter("block")
    )
    lines = (
        " ".join("".join(node.text for node in nodes).split()) for _, nodes in blocks
    )
    return "\n".join(filter(None, lines))


def extract_main_text(
    pages_df: DataFrame, settings: PathScoringConfig = PathScoringConfig()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``, without a shuffle.

    The text is empty for null, empty and boilerplate-only pages. Malformed markup is parsed on a best-effort basis,
    and a very long page is parsed in full by one task, in linear time. Paths with equal scores are retained or dropped
    together, and a path exactly at the cutoff is dropped. Null ids and URLs pass through, duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            raw_pages = batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()
            texts = [
                main_text(html.decode(errors="replace"), settings) for html in raw_pages
            ]
            yield batch.set_column(2, "text", pa.array(texts, batch["text"].type))

    source_df = pages_df.select("page_id", "url", col("html").alias("text"))
    return source_df.mapInArrow(extract_partition, source_df.schema.toNullable())


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts_df = extract_main_text(pages_df)
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))
