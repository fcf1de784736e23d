"""DOM node features: node type, descendants, ancestors, and statistics relative to siblings."""

import numpy as np

from foliograph.llm.dom import NODE_FLAGS, WORD_KINDS, Forest

_LANDMARKS = ["headline", "article", "main", "content_word"]
_BOILERPLATE_KINDS = [
    "nav",
    "header",
    "footer",
    "aside",
    "form",
    *(kind for kind in WORD_KINDS if kind != "content_word"),
]


class NodeTable:
    """Columnar representation of a DOM forest."""

    def __init__(self, forest: Forest):
        columns = np.array(forest.nodes, np.int64).reshape(-1, 7).T.copy()
        (
            self.parent,
            self.depth,
            self.marks,
            self.n_chars,
            self.n_link_chars,
            self.n_tags,
            self.n_stops,
        ) = columns
        self.index = np.arange(len(self.parent))
        self.root = np.maximum.accumulate(np.where(self.depth == 0, self.index, 0))
        # Find the last node of each subtree by pointer jumping along last-child links.
        last = self.index.copy()
        np.maximum.at(last, self.parent, self.index)
        while not np.array_equal(last, last[last]):
            last = last[last]
        self.end = last + 1

    def is_a(self, *kinds: str) -> np.ndarray:
        """Return a mask of the nodes that match any of the given kinds."""
        return self.marks & sum(NODE_FLAGS[kind] for kind in kinds) != 0

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its descendants."""
        prefix_sums = np.append(0, values.cumsum())
        return prefix_sums[self.end] - prefix_sums[:-1]

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Extend `mask` to include all descendants of the selected nodes."""
        return (
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        ).cumsum() > 0

    def sum_before(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of `values` within each page."""
        prefix_sums = values.cumsum() - values
        return prefix_sums - prefix_sums[self.root]

    def child_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's direct children."""
        return np.bincount(self.parent, values * (self.depth > 0), len(values))


def node_features(nodes: NodeTable) -> np.ndarray:
    """Build the (n_features, n_nodes) feature matrix. A node's features depend only on its own page."""
    contains = {kind: nodes.subtree_sum(nodes.is_a(kind)) > 0 for kind in _LANDMARKS}
    # A wrapper like <div class="has-sidebar"> around the headline does not make its descendants boilerplate.
    is_informative = ~(contains["headline"] | contains["main"])
    in_boilerplate = nodes.within(nodes.is_a(*_BOILERPLATE_KINDS) & is_informative)
    prose_chars = (nodes.n_chars - nodes.n_link_chars) * ~in_boilerplate
    # Per the HTML standard, a nested article represents a comment on the outer article.
    is_nested_article = (
        nodes.is_a("article") & nodes.within(nodes.is_a("article"))[nodes.parent]
    )
    features = [
        *(nodes.is_a(kind) for kind in NODE_FLAGS),
        *contains.values(),
        *(mask[nodes.root] for mask in contains.values()),
        *(
            nodes.within(nodes.is_a(kind))
            for kind in [*_LANDMARKS, "heading", "paragraph", "item", "quote"]
        ),
        *(
            nodes.within(nodes.is_a(kind) & is_informative)
            for kind in _BOILERPLATE_KINDS
        ),
        nodes.within(nodes.is_a("header", "header_word")),
        in_boilerplate,
        nodes.within(
            (nodes.subtree_sum(is_nested_article) > 0)
            & nodes.within(nodes.is_a("article"))[nodes.parent]
        ),
        nodes.depth,
        *_density_features(nodes, prose_chars),
        *_sibling_features(nodes),
        *_position_features(nodes, prose_chars),
    ]
    return np.array(features, np.float32)


def _density_features(nodes: NodeTable, prose_chars: np.ndarray) -> list[np.ndarray]:
    n_chars = nodes.subtree_sum(nodes.n_chars)
    n_prose = nodes.subtree_sum(prose_chars)
    n_runs = nodes.subtree_sum(nodes.is_a("run"))
    link_density = _ratio(nodes.subtree_sum(nodes.n_link_chars), n_chars)
    page_prose_ratio = _ratio(n_prose, n_prose[nodes.root])
    grandparent = nodes.parent[nodes.parent]
    return [
        n_chars,
        n_runs,
        n_prose[nodes.root],
        _ratio(n_chars, n_runs),
        _ratio(n_chars, nodes.subtree_sum(nodes.n_tags)),
        _ratio(nodes.subtree_sum(nodes.n_stops), n_chars),
        _ratio(n_prose, n_chars),
        _ratio(n_chars, n_chars[nodes.root]),
        *(
            values[idx]
            for values in (link_density, page_prose_ratio)
            for idx in (nodes.index, nodes.parent, grandparent)
        ),
    ]


def _sibling_features(nodes: NodeTable) -> list[np.ndarray]:
    n_chars = nodes.subtree_sum(nodes.n_chars)
    n_siblings = nodes.child_sum(n_chars > 0)[nodes.parent]
    paragraph_ratio = _ratio(
        nodes.child_sum(nodes.is_a("paragraph"))[nodes.parent], n_siblings
    )
    return [
        n_siblings,
        paragraph_ratio,
        paragraph_ratio[nodes.parent],
        _ratio(n_chars, n_chars[nodes.parent]),
        _ratio(n_chars, _group_max(n_chars * (nodes.depth > 0), nodes.parent)),
        nodes.index == nodes.parent + 1,
        nodes.end == nodes.end[nodes.parent],
    ]


def _position_features(nodes: NodeTable, prose_chars: np.ndarray) -> list[np.ndarray]:
    """Compute each node's position relative to the page, the headline and the element with the most direct prose."""
    n_prose = nodes.subtree_sum(prose_chars)
    n_direct_prose = nodes.child_sum(
        n_prose * (nodes.subtree_sum(nodes.is_a("run")) == 1)
    )
    has_multiple_prose_children = nodes.child_sum(n_prose > 0) > 1
    n_direct_prose *= has_multiple_prose_children
    has_most_prose = (n_direct_prose > 0) & (
        n_direct_prose == _group_max(n_direct_prose, nodes.root)
    )
    # Find the deepest elements that contain both a headline and other prose.
    is_headline = nodes.is_a("headline")
    has_story = (nodes.subtree_sum(is_headline) > 0) & (
        n_prose > nodes.subtree_sum(prose_chars * nodes.within(is_headline))
    )
    is_story_root = has_story & (nodes.child_sum(has_story) == 0)
    in_article = nodes.within(nodes.is_a("article") & (n_prose > 0))
    n_article_prose = nodes.subtree_sum(prose_chars * in_article)
    return [
        _ratio(
            nodes.sum_before(nodes.n_chars),
            nodes.subtree_sum(nodes.n_chars)[nodes.root],
        ),
        _ratio(nodes.sum_before(prose_chars), n_prose[nodes.root]),
        nodes.sum_before(is_headline),
        nodes.subtree_sum(is_headline)[nodes.root]
        - nodes.sum_before(is_headline)
        - nodes.subtree_sum(is_headline),
        nodes.within(has_most_prose),
        nodes.subtree_sum(has_most_prose) > 0,
        nodes.within(is_story_root),
        (n_article_prose == 0) & ~in_article & (n_article_prose[nodes.root] > 0),
    ]


def _group_max(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    maxima = np.zeros_like(values)
    np.maximum.at(maxima, groups, values)
    return maxima[groups]


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
