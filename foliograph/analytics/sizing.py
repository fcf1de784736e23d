"""Graph size and skew statistics: exact degrees and single-pass sketches for capacity planning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.extract.authors import explode_authors
from foliograph.extract.keywords import remove_stop_words
from foliograph.functions.text import tokens
from foliograph.functions.values import any_non_empty, coalesce_zero, strict_year
from foliograph.maintenance.audit import edge_counts
from foliograph.operators.unions import union_all
from foliograph.schema import (
    AUTHOR_NAME,
    EDGE_ENDPOINTS,
    EDGE_KINDS,
    EdgeKind,
    VertexKind,
)
from foliograph.sources.tables import Graph

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 20_000
# Tracking this many ids keeps the sketch's count error per id below 0.03% of total rows.
MAX_TRACKED_IDS = 10_000


def degree_histogram(graph: Graph) -> DataFrame:
    """Count stored vertices by degree for each edge label and endpoint, ignoring duplicate and dangling edges."""

    def build_histogram(edge: EdgeKind, vertex: VertexKind) -> DataFrame:
        valid_edges = graph.with_stored_ends(
            graph.table(edge).select(edge.source.id, "article_id").distinct(), edge
        )
        degrees = graph.table(vertex).join(
            valid_edges.groupBy(vertex.id).count(), vertex.id, "left"
        )
        labels = F.lit(edge.label).alias("edge_label"), F.lit(vertex.label).alias(
            "vertex_label"
        )
        return degrees.groupBy(*labels, coalesce_zero("count").alias("degree")).agg(
            F.count("*").alias("n_vertices")
        )

    return union_all(build_histogram(edge, vertex) for edge, vertex in EDGE_ENDPOINTS)


def degree_quantiles(
    graph: Graph, per_mille: tuple[int, ...] = (500, 900, 990, 999)
) -> DataFrame:
    """Compute approximate degree quantiles and the exact maximum degree for each edge label and endpoint."""
    degrees = union_all(
        edge_counts(graph, edge, vertex).withColumns(
            {"edge_label": F.lit(edge.label), "vertex_label": F.lit(vertex.label)}
        )
        for edge, vertex in EDGE_ENDPOINTS
    )
    summary = degrees.groupBy("edge_label", "vertex_label").agg(
        F.percentile_approx(
            "n_edges", [p / 1000 for p in per_mille], QUANTILE_ACCURACY
        ).alias("degree"),
        F.count("*").alias("n_vertices"),
        F.max("n_edges").alias("max_degree"),
    )
    quantiles = F.inline(F.arrays_zip(F.lit(list(per_mille)), "degree")).alias(
        "per_mille", "degree"
    )
    return summary.select(
        "edge_label", "vertex_label", quantiles, "n_vertices", "max_degree"
    )


def hub_vertices(graph: Graph, min_share: float = 0.004) -> DataFrame:
    """Estimate which authors and keywords hold at least `min_share` of their edge table, without shuffling its rows."""
    if not 10 / MAX_TRACKED_IDS <= min_share <= 1:
        raise ValueError(
            f"min_share must lie between {10 / MAX_TRACKED_IDS} and 1, not {min_share}"
        )

    def find_heavy_hitters(kind: EdgeKind) -> DataFrame:
        sketch = graph.table(kind).selectExpr(
            f"approx_top_k({kind.source.id}, {int(2 / min_share)}, {MAX_TRACKED_IDS}) AS frequent",
            "count(*) AS total_rows",
        )
        return sketch.selectExpr(
            f"'{kind.source.label}' AS label",
            "inline(frequent) AS (vertex_id, n_rows)",
            "total_rows",
        )

    return union_all(map(find_heavy_hitters, EDGE_KINDS)).filter(
        F.col("n_rows") >= min_share * F.col("total_rows")
    )


def estimate_build_size(records: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Estimate a build's distinct author and keyword counts, per publication year and overall (period 'all').

    Only HyperLogLog sketches are shuffled. The yearly sketches are merged to produce the overall estimate.
    """
    year = F.col("publication_year")
    with_period = records.withColumn(
        "period", F.when(strict_year(year).isNotNull(), year).otherwise("unknown")
    )
    authors = explode_authors(with_period, "period").filter(any_non_empty(AUTHOR_NAME))
    words = with_period.select(
        "period", F.explode(F.array_distinct(tokens("abstract"))).alias("keyword")
    )
    observations = union_all(
        [
            with_period.select("period", "record_id"),
            authors.select("period", F.xxhash64(*AUTHOR_NAME).alias("author")),
            remove_stop_words(words, "keyword", stop_words),
        ]
    )
    kinds = ["author", "keyword"]
    sketches = observations.groupBy("period").agg(
        F.count("record_id").alias("n_records"),
        *[F.hll_sketch_agg(kind, DISTINCT_SKETCH_BITS).alias(kind) for kind in kinds],
    )
    # Add a zero-count row so period 'all' is reported even when the input is empty.
    zero_row = records.sparkSession.sql("SELECT 'all' AS period, 0 AS n_records")
    rolled_up = union_all(
        [
            sketches.withColumn("period", F.explode(F.array("period", F.lit("all")))),
            zero_row,
        ]
    )
    return rolled_up.groupBy("period").agg(
        F.sum("n_records").alias("n_records"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(kind)).alias(f"n_{kind}s")
            for kind in kinds
        ],
    )
