"""Main text extraction from web pages, using a wrapper (site template) inferred from all pages of each host.

The wrapper captures what a single page cannot show: which texts are constant across pages, which text nodes are mostly
links, and where the site usually puts its content. Each page is matched against it to select the content text nodes.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, lower, nullif, regexp_extract

from tillstream.llm import wrappers
from tillstream.llm.html_tokens import parse_page
from tillstream.llm.runtime import (
    chunk_batches,
    ship_library,
    checkpoint_to_storage,
    temp_column_name,
    with_text_columns,
)
from tillstream.llm.wrappers import FLOW_TEXT_TAGS, GROUP, TEXT, Node

# Larger wrappers are pruned of their rarest nodes; pages containing those nodes fall back to their own statistics.
MAX_WRAPPER_NODES = 2000

# A host's page shapes are salted across this many tasks for alignment, then merged in a single task.
_TASKS_PER_HOST = 64
_HTML_BYTES_PER_CHUNK = 16 << 20

_HOST = r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"

# A constant text node is template text if it appears on pages with different titles, or on at least this many pages
# and at least half of all pages.
_MIN_TEMPLATE_PAGES = 3
_MAX_LINK_DENSITY = 0.6

# Weight multipliers for constant text, comment lists, ``<article>`` and ``<main>`` landmarks, and content under
# a main heading.
_CONSTANT_FACTOR = 0.02
_RECORDS_FACTOR = 0.05
_LANDMARK_FACTOR = 20
_TITLE_FACTOR = 4

# The search descends into a child above the first share of the weight, unless sibling paragraphs reach the second.
_DOMINANT_SHARE, _PARAGRAPH_SHARE = 0.5, 0.2

# An element marked as boilerplate may still contain the article if it holds more than this share of the page's prose.
_FRAME_RATIO = 0.2

# A comment's byline is shorter than this. Text in the tags below is also short, but is not treated as a byline.
_BYLINE_CHARACTERS = 40
_SHORT_TEXT_TAGS = ("h1", "h2", "h3", "figcaption", "li", "td", "th")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer ``(host, wrapper)`` from pages with a ``url`` and ``html``. Parse ``wrapper`` with :meth:`Node.from_json`.

    Pages with the same shape (DOM structure) are merged before the shuffle, and shapes are aligned in hash order.
    As a result, large hosts do not cause skew, and the wrappers do not depend on the input partitioning.
    """
    ship_library(pages.sparkSession)
    schema = "host string, task int, shape long, wrapper string"
    shapes = (
        pages.select(_url_host().alias("host"), "html")
        .dropna()
        .mapInArrow(_merge_equal_shapes, schema)
    )
    for keys in (["host", "task"], ["host"]):
        shapes = (
            shapes.repartition(*keys)
            .sortWithinPartitions(*keys, "shape")
            .mapInArrow(_align_shapes, schema)
        )
    return shapes.select("host", "wrapper")


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Add or replace ``text`` with the article's blocks in document order, one per line, with whitespace normalised.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments are removed. ``host_wrappers``
    is inferred from ``pages`` if omitted. A page without a host or wrapper uses only its own statistics; null or
    empty ``html`` produces empty text. All rows are kept, including duplicates, and ties go to the first candidate.
    """
    if host_wrappers is None:
        # Checkpointing gives Spark the table size, so it is broadcast if small; otherwise Spark splits skewed hosts.
        host_wrappers = checkpoint_to_storage(infer_wrappers(pages), "wrappers")
    host_col = temp_column_name()
    wrapper_col = temp_column_name()
    joined = pages.join(
        host_wrappers.select("host", "wrapper").toDF(host_col, wrapper_col),
        _url_host() == col(host_col),
        "left",
    )
    html_df = joined.withColumn("text", col("html"))
    return with_text_columns(
        html_df, _extract_texts, {"text": "string"}, col(wrapper_col)
    ).drop(host_col, wrapper_col)


def extract_page_text(html: str, wrapper: Node | None) -> str:
    """Extract the article text from a single page."""
    page, blocks = parse_page(html)
    text_nodes = _PageClassifier(page, wrapper).article()
    return "\n".join(
        blocks[index]
        for index in sorted(
            index for text_node in text_nodes for index in text_node.blocks
        )
    )


def _url_host() -> Column:
    return nullif(lower(regexp_extract("url", _HOST, 1)), lit(""))


def _shapes_to_batch(rows: list[tuple[str, int, int, Node]]) -> pa.RecordBatch:
    schema = pa.struct(
        {
            "host": pa.string(),
            "task": pa.int32(),
            "shape": pa.int64(),
            "wrapper": pa.string(),
        }
    )
    return pa.RecordBatch.from_struct_array(
        pa.array([(*keys, node.to_json()) for *keys, node in rows], schema)
    )


def _merge_equal_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, "html", _HTML_BYTES_PER_CHUNK):
        merged: dict[tuple[str, int], Node] = {}
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            page = parse_page(html.as_py())[0]
            first_page = merged.setdefault(
                (host, xxhash.xxh3_64_intdigest(str(page).encode()) >> 1), page
            )
            if first_page is not page:
                wrappers.generalise(first_page, page)
        yield _shapes_to_batch(
            [
                (host, shape % _TASKS_PER_HOST, shape, node)
                for (host, shape), node in merged.items()
            ]
        )


def _align_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge sorted rows into one wrapper per host and task. ``task`` is emitted as ``shape`` for the next stage."""
    rows = (
        row for batch in chunk_batches(batches, "wrapper") for row in batch.to_pylist()
    )
    for (host, task), task_rows in groupby(rows, itemgetter("host", "task")):
        wrapper = None
        for _, shape_rows in groupby(task_rows, itemgetter("shape")):
            shape = reduce(
                wrappers.generalise,
                (Node.from_json(row["wrapper"]) for row in shape_rows),
            )
            wrapper = wrappers.prune(
                wrappers.generalise(wrapper, shape) if wrapper else shape,
                MAX_WRAPPER_NODES,
            )
        yield _shapes_to_batch([(host, 0, task, wrapper)])


_parse_wrapper = lru_cache(maxsize=128)(Node.from_json)


def _extract_texts(pages: pa.Array, own_wrappers: pa.Array) -> dict:
    pairs = zip(pages.to_pylist(), (wrapper.as_py() for wrapper in own_wrappers))
    return {
        "text": [
            extract_page_text(html, wrapper and _parse_wrapper(wrapper))
            for html, wrapper in pairs
        ]
    }


class _PageClassifier:
    """Classifies a page's nodes as content or boilerplate, using the wrapper's host-level statistics."""

    def __init__(self, page: Node, wrapper: Node | None) -> None:
        self._page = page
        self._known = {node: node for node in page.nodes()}
        if wrapper:
            self._known.update(wrappers.match_nodes(page, wrapper))
        self._weights: dict[Node, float] = {}
        self._all_prose = self._prose(page)

    def article(self) -> list[Node]:
        """Return the article's text nodes, including its title even if that lies just outside the article region."""
        self._weigh(self._page)
        region, preceding_titles = self._page, []
        while region.tag != "article" and (child := self._dominant_child(region)):
            for sibling in region.children[: region.children.index(child)]:
                preceding_titles = self._titles(sibling) or preceding_titles
            region = child
        text_nodes = list(self._slots(region))
        region_titles = self._titles(region)
        if set(region_titles).isdisjoint(text_nodes):
            text_nodes += (region_titles or preceding_titles)[-1:]
        content_nodes = [
            text_node
            for text_node in text_nodes
            if not self._is_template(text_node, region)
        ]
        # A host may contain only duplicates of one article, where all text is constant, or versions sharing a title.
        return (
            list(
                {
                    *content_nodes,
                    *(region_titles[:1] if region.tag == "article" else ()),
                }
            )
            if content_nodes
            else text_nodes
        )

    def _prose(self, node: Node) -> float:
        """Return the average number of non-link characters per page, down-weighting constant text."""
        if node.tag != TEXT:
            return sum(map(self._prose, node.children))
        wrapper_node = self._known[node]
        is_constant = wrapper_node.digest is not None and wrapper_node.pages > 1
        return (
            (wrapper_node.characters - wrapper_node.linked)
            / wrapper_node.pages
            * (_CONSTANT_FACTOR if is_constant else 1)
        )

    def _weigh(self, node: Node) -> float:
        if self._is_furniture(node):
            weight = 0
        elif node.tag == TEXT:
            weight = self._prose(node)
        else:
            weight = sum(map(self._weigh, node.children))
            if self._is_records(node):
                weight *= _RECORDS_FACTOR
            elif node.tag in ("article", "main") and not self._known[node].repeated:
                weight *= _LANDMARK_FACTOR
            elif len(node.children) > 1 and any(
                child.tag == "h1" for child in node.children
            ):
                weight *= _TITLE_FACTOR
        self._weights[node] = weight
        return weight

    def _dominant_child(self, node: Node) -> Node | None:
        total = sum(self._weights[child] for child in node.children)
        paragraphs = [
            child
            for child in node.children
            if child.tag in FLOW_TEXT_TAGS or child.tag in (GROUP, "h1")
        ]
        best = max(
            (child for child in node.children if child not in paragraphs),
            key=self._weights.get,
            default=None,
        )
        if best is None or self._weights[best] <= _DOMINANT_SHARE * total:
            return None
        is_repeated = (
            sum(self._known[child] is self._known[best] for child in node.children) > 1
        )
        return (
            None
            if is_repeated
            or sum(map(self._weights.get, paragraphs)) >= _PARAGRAPH_SHARE * total
            else best
        )

    def _slots(self, node: Node) -> Iterator[Node]:
        for child in node.children:
            wrapper_node = self._known[child]
            if child.tag == TEXT:
                if (
                    node.tag == "h1"
                    or wrapper_node.linked
                    <= _MAX_LINK_DENSITY * wrapper_node.characters
                ):
                    yield child
            elif not (self._is_furniture(child) or self._is_records(child)):
                yield from self._slots(child)

    @staticmethod
    def _titles(node: Node) -> list[Node]:
        return [
            child
            for element in node.nodes()
            if element.tag == "h1"
            for child in element.children
            if child.tag == TEXT
        ]

    def _is_template(self, text_node: Node, region: Node) -> bool:
        wrapper_node = self._known[text_node]
        is_common = wrapper_node.pages >= max(
            _MIN_TEMPLATE_PAGES, self._known[region].pages / 2
        )
        return wrapper_node.digest is not None and (
            wrapper_node.title is None or is_common
        )

    def _is_furniture(self, node: Node) -> bool:
        """Check for boilerplate markup, exempting page-level containers like ``<form>`` or ``class="with-sidebar"``."""
        if not node.furniture or self._prose(node) <= _FRAME_RATIO * self._all_prose:
            return node.furniture
        tags = {element.tag for element in node.nodes()}
        return not (
            "main" in tags or "p" in tags and ("h1" in tags or node.tag == "form")
        )

    def _is_records(self, node: Node) -> bool:
        """Check whether the node is a repeated container with a short byline next to its text, like a user comment."""
        wrapper_node = self._known[node]
        if not wrapper_node.repeated or node.tag not in (
            "div",
            "section",
            "article",
            "li",
        ):
            return False
        elements = [
            element
            for element in wrapper_node.nodes()
            if element.tag not in _SHORT_TEXT_TAGS and not element.optional
        ]
        avg_lengths = [
            child.characters / child.texts
            for element in elements
            for child in element.children
            if child.tag == TEXT
        ]
        return bool(avg_lengths) and min(avg_lengths) < min(
            _BYLINE_CHARACTERS, max(avg_lengths) / 2
        )
