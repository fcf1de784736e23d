"""Related-article links."""

from fractions import Fraction

from pyspark.sql import DataFrame

from foliograph.operators.similarity import find_similar_sets
from foliograph.sources.scratch import materialize
from foliograph.sources.tables import Graph


def related_pairs(
    graph: Graph, min_similarity: Fraction = Fraction(3, 5), min_shared: int = 3
) -> DataFrame:
    """Find all article pairs with at least `min_shared` common keywords and Jaccard similarity >= `min_similarity`."""
    edges = materialize(graph.keyword_uses().drop("term_count"))
    pairs = find_similar_sets(
        edges, "article_id", "keyword_id", min_similarity, min_shared
    )
    return pairs.selectExpr(
        "a AS article_a", "b AS article_b", "int(n_shared) AS n_shared", "similarity"
    )
