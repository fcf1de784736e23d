"""Main text extraction from HTML: score each DOM node with boosted trees and keep the highest-scoring subtree."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.llm.boosting import Tree, fit_trees, log_odds
from foliograph.llm.dom import Forest
from foliograph.llm.dom_features import NodeTable, node_features
from foliograph.llm.frames import utf8_values
from foliograph.llm.page_layouts import example_page
from foliograph.operators.ranking import hash_sample
from foliograph.sources.scratch import materialize

# Pages are batched for scoring until the batch reaches this many nodes.
_NODE_BATCH_SIZE = 10_000


def generate_layout_examples(
    spark: SparkSession, n_pages: int = 3_000, first: int = 0
) -> DataFrame:
    """Generate synthetic (html, main_text) training pages in common layouts, for use alone or with labelled pages."""
    arrow_type = pa.struct([("html", pa.string()), ("main_text", pa.string())])

    @F.arrow_udf("html string, main_text string")
    def generate_pages(page_ids: pa.Array) -> pa.Array:
        return pa.array(map(example_page, page_ids.to_pylist()), arrow_type)

    return (
        spark.range(first, first + n_pages)
        .select(generate_pages("id").alias("page"))
        .select("page.*")
    )


def train_extractor(labelled_pages: DataFrame, max_pages: int = 3_000) -> list[Tree]:
    """Train a content node classifier on (html, main_text) rows, where main_text has one block per line.

    The trees are fitted on a bounded sample: the `max_pages` pages with the lowest hash. Rows with a null in either
    column are ignored. With no training examples, the extractor keeps no nodes.
    """
    pages = materialize(labelled_pages.select("html", "main_text")).dropna()
    forest, labels = Forest(), []
    for page in hash_sample(pages, pages.columns, max_pages).collect():
        first_node, blocks = len(forest.nodes), set(page.main_text.split("\n"))
        forest.add_page(page.html)
        labels += [
            forest.texts.get(node) in blocks
            for node in range(first_node, len(forest.nodes))
        ]
    nodes = NodeTable(forest)
    return fit_trees(node_features(nodes), nodes.subtree_sum(np.array(labels)) > 0)


def main_text(trees: list[Tree], html: Column | str = "html") -> Column:
    """Extract the main text of a page, with one block per line in document order.

    HTML entities are decoded, and whitespace within a block is collapsed to single spaces. A line break ends a block.
    Null, empty and textless pages return ''. Pages are parsed in full regardless of length, depth or malformed markup.
    Rows are processed independently, so identical pages produce identical text regardless of other rows and columns.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        forests = _parse_page_batches(
            page.decode(errors="replace") for page in utf8_values(pages)
        )
        return pa.concat_arrays(
            [
                pa.array(_extract_main_texts(forest, trees), pa.string())
                for forest in forests
            ]
        )

    return extract(html)


def select_content_nodes(parents: list[int], scores: list[float]) -> list[bool]:
    """Return a mask of the nodes to keep in order to maximize the total score.

    Nodes must be in document order, with each root as its own parent. A node can only be kept if its parent is kept,
    and a kept node with children must keep at least one of them.
    """
    subtree_scores = list(scores)
    best_child = [None] * len(scores)
    for node in reversed(range(len(scores))):
        if best_child[node] is not None:
            subtree_scores[node] += min(subtree_scores[best_child[node]], 0)
        if (parent := parents[node]) != node:
            subtree_scores[parent] += max(subtree_scores[node], 0)
            if (
                best_child[parent] is None
                or subtree_scores[node] > subtree_scores[best_child[parent]]
            ):
                best_child[parent] = node
    is_content = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        is_content[node] = is_content[parent] and (
            is_content[node] or best_child[parent] == node
        )
    return is_content


def _parse_page_batches(pages: Iterable[str]) -> Iterator[Forest]:
    forest = Forest()
    for page in pages:
        if len(forest.nodes) >= _NODE_BATCH_SIZE:
            yield forest
            forest = Forest()
        forest.add_page(page)
    yield forest


def _extract_main_texts(forest: Forest, trees: list[Tree]) -> list[str]:
    nodes = NodeTable(forest)
    is_content = select_content_nodes(
        nodes.parent.tolist(), log_odds(trees, node_features(nodes)).tolist()
    )
    roots = nodes.root.tolist()
    blocks_by_root = {root: [] for root in roots}
    for node, text in forest.texts.items():
        if is_content[node]:
            blocks_by_root[roots[node]].append(text)
    return ["\n".join(blocks) for blocks in blocks_by_root.values()]
