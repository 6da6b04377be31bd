"""Main text extraction from web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into a site style tree. A node is important if its presentation or content has high
entropy across those pages, and subtrees of low importance are treated as boilerplate. The merge aggregates by node,
so a large host is distributed across all tasks. Pruning runs once per distinct page layout.

Entropy cannot distinguish an article from comments or rotating adverts, and gives no signal for a single-page host.
Link lists and subtrees that the markup identifies as outside the article are therefore also treated as boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.frames import join_lookup, materialize
from shelfcast.llm.html_tree import ARTICLE, ASIDE, HEADER, MAIN, Page
from shelfcast.llm.workers import apply_arrow_udf

_NODE_TYPE = pa.struct(
    {
        "key": pa.int64(),
        "parent": pa.int32(),
        "is_aside": pa.bool_(),
        "is_article": pa.bool_(),
        "is_named": pa.bool_(),
        "is_links": pa.bool_(),
        "has_title": pa.bool_(),
    }
)
_PARSED_TYPE = pa.struct(
    {
        "nodes": pa.list_(_NODE_TYPE),
        "styles": pa.list_(pa.struct({"key": pa.int64(), "style": pa.int64()})),
        "blocks": pa.list_(
            pa.struct({"node": pa.int32(), "text": pa.string(), "is_first": pa.bool_()})
        ),
    }
)

_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"

# Link density above which a node is treated as a navigation menu.
_LINK_SHARE = 0.7

# Skip entropy-based pruning if the main node scores below this: duplicate pages make the article look like boilerplate.
_INFORMATIVE_THRESHOLD = 0.5

_PRUNED_NODES = 1 << 14


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for main text extraction.

    Subtrees are pruned if their importance is below ``threshold`` times that of the page's main text. A node on fewer
    than ``min_pages`` pages gets the maximum importance of 1. A node's own entropy is weighted against its children's
    by ``1 - attenuation ** n``, where ``n`` is its number of styles. If ``use_markup`` is false, only entropy is used.
    """

    threshold: float = 0.8
    attenuation: float = 0.9
    min_pages: int = 2
    use_markup: bool = True


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and text length in code points, ``n_chars``.

    The full ``html`` is parsed. Character references are decoded, whitespace within a block is collapsed to one space,
    and blocks are joined by a blank line. Null or empty HTML yields empty text. A page without a host is treated as
    its own site. Duplicate rows are preserved, and entropy-based pruning removes nothing if all pages of a site are
    identical. Ties for the main content node resolve to the first node. Other columns are ignored, and empty input
    yields an empty DataFrame.
    """
    parsed = materialize(
        parse_pages(pages).withColumn("layout", F.xxhash64("nodes")), "parsed-pages"
    )
    layouts = parsed.select("layout", "nodes").distinct()
    nodes = layouts.select(
        "layout", F.posexplode("nodes").alias("place", "node")
    ).select("layout", "place", "node.*")
    scored_nodes = join_lookup(
        nodes, materialize(site_style_tree(parsed, settings), "style-tree"), "key"
    )
    sorted_nodes = F.sort_array(
        F.collect_list(F.struct("place", *scored_nodes.drop("layout", "place").columns))
    )
    trees = scored_nodes.groupBy("layout").agg(sorted_nodes.alias("tree"))

    def prune(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_flag_content_nodes(tree, settings) for tree in batch.to_pylist()],
            pa.list_(pa.bool_()),
        )

    masks = trees.select(
        "layout",
        apply_arrow_udf(prune, F.col("tree"), "array<boolean>", _PRUNED_NODES).alias(
            "kept"
        ),
    )
    joined = join_lookup(parsed, materialize(masks, "pruned-layouts"), "layout")
    text = F.array_join(
        F.filter("blocks", lambda block: F.col("kept")[block["node"]])["text"], "\n\n"
    )
    return joined.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``nodes``, distinct ``styles`` and text ``blocks``, keeping ``page_id`` and ``url``."""

    def parse(batch: pa.StructArray) -> pa.Array:
        trees = map(
            Page, batch.field("host").to_pylist(), batch.field("text").to_pylist()
        )
        return pa.array([_page_to_record(page) for page in trees], _PARSED_TYPE)

    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    host = F.nullif(
        F.lower(F.regexp_extract(F.col("url").cast("string"), _HOST, 1)), F.lit("")
    )
    page = F.struct(F.coalesce(host, F.md5(html)).alias("host"), html.alias("text"))
    parsed = pages.select(
        "page_id",
        "url",
        apply_arrow_udf(parse, page, from_arrow_type(_PARSED_TYPE)).alias("page"),
    )
    return parsed.select("page_id", "url", "page.*")


def site_style_tree(
    parsed: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Compute ``pages`` and ``styles`` counts, mean ``chars`` and importance scores for each node ``key``.

    ``presentation`` importance is the entropy of the node's styles. ``content`` importance is one minus the
    length-weighted mean entropy of its distinct texts across pages. All logarithms use the page count as their base.
    """

    def make_feature(key: Column, value: Column, chars: Column) -> Column:
        return F.struct(key.alias("key"), value.alias("feature"), chars.alias("chars"))

    styles = F.transform(
        "styles", lambda style: make_feature(style["key"], style["style"], F.lit(0))
    )
    texts = F.transform(
        F.filter("blocks", lambda block: block["is_first"]),
        lambda block: make_feature(
            F.col("nodes")[block["node"]]["key"],
            F.xxhash64(block["text"]),
            F.length(block["text"]),
        ),
    )
    feature_counts = (
        parsed.select(F.inline_outer(F.concat(styles, texts)))
        .groupBy("key", "feature", "chars")
        .count()
    )
    is_style = F.col("chars") == 0
    count = F.col("count")
    chars = F.col("chars")
    num_pages = F.sum(F.when(is_style, count))

    def importance(mean_log_pages: Column) -> Column:
        return F.round(
            F.when(num_pages < max(2, settings.min_pages), 1.0).otherwise(
                1 - mean_log_pages / F.ln(num_pages)
            ),
            9,
        )

    return feature_counts.groupBy("key").agg(
        num_pages.alias("pages"),
        F.count_if(is_style).alias("styles"),
        (F.sum(chars * count) / num_pages).alias("chars"),
        importance(F.sum(F.when(is_style, count * F.ln(count))) / num_pages).alias(
            "presentation"
        ),
        F.when(F.sum(chars) > 0, importance(F.sum(chars * F.ln(count)) / F.sum(chars)))
        .otherwise(0)
        .alias("content"),
    )


def _page_to_record(page: Page) -> dict:
    """Convert a page to a ``_PARSED_TYPE`` record, deriving each node's flags from the markup."""
    nodes = page.nodes
    subtree_chars = [node.chars for node in nodes]
    has_title = [node.has_title for node in nodes]
    contains_main = [node.role == MAIN for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        parent = nodes[index].parent
        subtree_chars[parent] += subtree_chars[index]
        has_title[parent] |= has_title[index]
        contains_main[parent] |= contains_main[index] or (
            nodes[index].role == ARTICLE and has_title[index]
        )

    node_records, in_article = [], []
    for index, node in enumerate(nodes):
        is_article = node.role in (ARTICLE, MAIN)
        in_article.append(is_article or (index > 0 and in_article[node.parent]))
        # A form, or a class such as ``sidebar-layout``, may wrap the article itself.
        is_wrapper = has_title[index] and 2 * subtree_chars[index] > subtree_chars[0]
        is_article_header = has_title[index] and in_article[index]
        is_aside = not contains_main[index] and {
            ASIDE: not is_wrapper,
            HEADER: not is_article_header,
        }.get(node.role, False)
        is_links = node.link_chars > _LINK_SHARE * node.chars and not node.has_title
        node_records.append(
            (
                node.key,
                node.parent,
                is_aside,
                is_article,
                node.is_named,
                is_links,
                has_title[index],
            )
        )

    first_positions: dict[tuple[int, str], int] = {}
    blocks = [
        (
            node_index,
            text,
            first_positions.setdefault((nodes[node_index].key, text), position)
            == position,
        )
        for position, (node_index, text) in enumerate(page.blocks)
    ]
    return {
        "nodes": node_records,
        "styles": sorted({(node.key, node.style) for node in nodes}),
        "blocks": blocks,
    }


def _composite_importance(
    tree: list[dict], content_scores: list[float], attenuation: float
) -> list[float]:
    """Blend each node's presentation importance with the length-weighted importance of its text and child subtrees."""
    subtree_chars = [node["chars"] for node in tree]
    weighted_sums = [node["chars"] * score for node, score in zip(tree, content_scores)]
    composite = [0.0] * len(tree)
    for index, node in reversed(list(enumerate(tree))):
        if subtree_chars[index]:
            decay = attenuation ** node["styles"]
            composite[index] = (1 - decay) * node[
                "presentation"
            ] + decay * weighted_sums[index] / subtree_chars[index]
        if index:
            subtree_chars[node["parent"]] += subtree_chars[index]
            weighted_sums[node["parent"]] += composite[index] * subtree_chars[index]
    return composite


def _with_ancestors(tree: list[dict], indices: Iterable[int]) -> set[int]:
    """Return the indices of the given nodes and all their ancestors."""
    visited = set()
    for index in indices:
        while index >= 0 and index not in visited:
            visited.add(index)
            index = tree[index]["parent"]
    return visited


def _propagate_to_descendants(tree: list[dict], flags: list[bool]) -> list[bool]:
    """Flag all descendants of flagged nodes, updating ``flags`` in place and returning it."""
    for index, node in enumerate(tree[1:], start=1):
        flags[index] = flags[index] or flags[node["parent"]]
    return flags


def _find_main_content_node(tree: list[dict], is_excluded: list[bool]) -> int:
    """Return the index of the node with the most page-specific text, breaking ties by text length."""

    def sort_key(index: int) -> tuple:
        node = tree[index]
        return (
            not is_excluded[index],
            not node["is_links"],
            node["chars"] * node["content"],
            node["chars"],
        )

    return max(range(len(tree)), key=sort_key)


def _flag_excluded_nodes(tree: list[dict]) -> list[bool]:
    """Flag nodes excluded by the markup: asides, and anything outside an article containing the title or most text."""
    is_aside = _propagate_to_descendants(tree, [node["is_aside"] for node in tree])
    main_path = _with_ancestors(tree, [_find_main_content_node(tree, is_aside)])
    articles = {
        index
        for index, node in enumerate(tree)
        if node["is_article"] and not is_aside[index]
    }
    titled_articles = {index for index in articles if tree[index]["has_title"]}
    innermost = titled_articles - _with_ancestors(
        tree, [tree[index]["parent"] for index in titled_articles]
    )
    candidates = innermost & main_path or innermost or articles & main_path
    if not candidates:
        return is_aside
    parent = tree[max(candidates)]["parent"]
    in_article = _propagate_to_descendants(
        tree, [node["is_article"] and node["parent"] == parent for node in tree]
    )
    return [aside or not inside for aside, inside in zip(is_aside, in_article)]


def _flag_content_nodes(tree: list[dict], settings: ExtractionSettings) -> list[bool]:
    """Return a boolean mask of the layout nodes whose text should be kept."""
    is_excluded = (
        _flag_excluded_nodes(tree) if settings.use_markup else [False] * len(tree)
    )
    is_menu = [settings.use_markup and node["is_links"] for node in tree]
    content_scores = [
        0 if is_excluded[index] or is_menu[index] else node["content"]
        for index, node in enumerate(tree)
    ]
    composite = _composite_importance(tree, content_scores, settings.attenuation)
    main_index = _find_main_content_node(tree, is_excluded)
    main_path = _with_ancestors(tree, [main_index])
    threshold = (
        settings.threshold * content_scores[main_index]
        if content_scores[main_index] >= _INFORMATIVE_THRESHOLD
        else -1
    )

    mask, in_main = [], []
    for index, node in enumerate(tree):
        # Tables and sections within the article are unnamed, and are kept even if they repeat across pages.
        in_main.append(
            index == main_index
            or (
                0 < main_index < index
                and in_main[node["parent"]]
                and not node["is_named"]
            )
        )
        # A subtree containing the article always scores highly, so score its root on its own text only.
        importance = (
            content_scores[index]
            if index in main_path
            else max(content_scores[index], composite[index])
        )
        mask.append(
            not is_excluded[index]
            and (in_main[index] or (importance >= threshold and not is_menu[index]))
        )
    return mask
