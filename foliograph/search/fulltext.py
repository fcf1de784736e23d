"""Batched full-text search: a vertex is a hit if it contains every term of the request.

Requests with the same set of terms are deduplicated into one query, and the index is filtered to the requested terms.
Each query is compared only with the vertices that contain its rarest term, inside a tile: a hash partition that holds
each vertex at most once. Hits are matched, counted and limited to the top k within each tile, so only those top
(query, vertex) pairs are shuffled and sorted by Spark.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.functions.text import terms
from foliograph.functions.values import coalesce_zero
from foliograph.operators.joins import join_aggregate
from foliograph.operators.ranking import first_per, top_k
from foliograph.schema import AUTHOR_NAME, ID_TRIPLE
from foliograph.search.index import term_bucket
from foliograph.sources.scratch import materialize
from foliograph.sources.tables import Graph

# A query is encoded as its sorted distinct terms, joined by a character that cannot occur in a term.
_SEPARATOR = " "

# Broadcast the queries' rarest terms if their total size is within this limit.
MAX_BROADCAST_QUERY_BYTES = 4 * 2**20
# Maximum number of requested terms to push down to the index scan.
MAX_FILTER_TERMS = 5_000
# Target number of vertices and queries per tile. The vertices of a more frequent term are sliced across several tiles.
ROWS_PER_TILE = 100_000


def search_titles(
    graph: Graph, index: DataFrame, requests: DataFrame, k: int = 10
) -> DataFrame:
    """Return the hit count and the k hits with the shortest titles for each 'title_text' request."""
    request_queries = _materialize_queries(
        requests.filter("kind = 'title_text'"), F.col("search_text")
    )
    top_hits = materialize(
        _rank_top_hits(
            request_queries,
            index.filter("label = 'article' AND field = 'full_title'"),
            k,
        )
    )
    article_hits = top_hits.withColumnRenamed("vertex_id", "article_id").join(
        graph.articles, "article_id"
    )
    return article_hits.select(
        "request_id", "rank", "article_id", "full_title", "n_hits"
    )


def search_articles(index: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Find the articles whose ids or title contain all terms of each 'title_text' or 'article' request.

    Returns the hit count and the top k hits, ranked by most terms matched in the ids, then by shortest title.
    """
    text = F.when(F.col("kind") == "article", F.concat_ws(" ", *ID_TRIPLE)).otherwise(
        F.col("search_text")
    )
    request_queries = _materialize_queries(
        requests.filter("kind IN ('title_text', 'article')"), text
    )
    top_hits = _rank_top_hits(
        request_queries, index.filter("label = 'article'"), k, ID_TRIPLE
    )
    return top_hits.selectExpr(
        "request_id",
        "rank",
        "vertex_id AS article_id",
        "telling_terms AS id_terms",
        "n_hits",
    )


def search_authors(index: DataFrame, requests: DataFrame, k: int = 10) -> DataFrame:
    """Return the hit count and the top k authors for each 'author_text' request, ranked by matched name terms."""
    request_queries = _materialize_queries(
        requests.filter("kind = 'author_text'"), F.col("search_text")
    )
    top_hits = _rank_top_hits(
        request_queries,
        index.filter("label = 'author'"),
        k,
        AUTHOR_NAME,
        shortest_first=False,
    )
    return top_hits.selectExpr(
        "request_id",
        "rank",
        "vertex_id AS author_id",
        "telling_terms AS name_terms",
        "n_hits",
    )


def search_keywords(
    graph: Graph, index: DataFrame, requests: DataFrame, k: int = 10
) -> DataFrame:
    """Find the keywords that contain all keyword and tag terms of each 'keyword' request, ignoring case.

    This is the full-text counterpart of the exact lookup. Returns the k hits with the fewest terms.
    """
    request_queries = _materialize_queries(
        requests.filter("kind = 'keyword'"), F.concat_ws(" ", "keyword", "tag")
    )
    top_hits = materialize(
        _rank_top_hits(request_queries, index.filter("label = 'keyword'"), k)
    )
    keyword_hits = top_hits.withColumnRenamed("vertex_id", "keyword_id").join(
        graph.keywords, "keyword_id"
    )
    return keyword_hits.select(
        "request_id", "rank", "keyword_id", "keyword", "tag", "n_hits"
    )


def filter_entries_by_terms(entries: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Return the index entries whose term appears in the `term` column of `query_terms`.

    A small set of terms is pushed down as a filter to prune buckets, files and row groups. A large set is semi-joined.
    """
    distinct_terms = query_terms.select("term").distinct()
    term_rows = (
        distinct_terms.select("term", term_bucket())
        .limit(MAX_FILTER_TERMS + 1)
        .collect()
    )
    if len(term_rows) > MAX_FILTER_TERMS:
        return join_aggregate(entries, distinct_terms, "term", "left_semi")
    pruned_entries = entries.filter(
        F.col("bucket").isin(sorted({row.bucket for row in term_rows}))
    )
    # Terms contain only letters, marks and numbers, so they are safe to inline in SQL without escaping.
    return pruned_entries.filter(
        f"term IN ({', '.join(repr(row.term) for row in term_rows) or 'NULL'})"
    )


def _materialize_queries(requests: DataFrame, text: Column) -> DataFrame:
    """Return (request_id, query), materialized so that Spark knows whether the batch is small enough to broadcast."""
    query = F.array_join(F.sort_array(F.array_distinct(terms(text))), _SEPARATOR)
    return materialize(requests.select("request_id", query.alias("query")))


def _rank_top_hits(
    requests: DataFrame,
    entries: DataFrame,
    k: int,
    boosted_fields: Sequence[str] = (),
    shortest_first: bool = True,
) -> DataFrame:
    """Return the top k hits for each request, with their `rank` and the total hit count `n_hits`.

    Hits are ranked by most terms matched in `boosted_fields` (the `telling_terms` column), then by shortest name if
    `shortest_first` is set, then by lowest id.
    """
    query_terms = (
        requests.select("query")
        .distinct()
        .withColumn("term", F.explode(F.split("query", _SEPARATOR)))
    )
    vertices = filter_entries_by_terms(entries, query_terms).groupBy(
        "vertex_id", "name_length"
    )
    boosted_terms = F.collect_set(
        F.when(F.col("field").isin(list(boosted_fields)), F.col("term"))
    )
    vertices = materialize(
        vertices.agg(
            F.collect_set("term").alias("terms"), boosted_terms.alias("telling")
        )
    )

    frequencies = (
        vertices.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    term_counts = join_aggregate(query_terms, frequencies, "term", "left")
    queries = materialize(
        first_per(term_counts, ["query"], [F.asc_nulls_first("count"), "term"]).filter(
            "count > 0"
        )
    )
    tiled_vertices, tiled_queries = _assign_tiles(vertices, queries)

    tiebreakers = ["name_length", "vertex_id"] if shortest_first else ["vertex_id"]
    id_type = vertices.schema["vertex_id"].dataType.simpleString()
    schema = f"query string, vertex_id {id_type}, name_length int, telling_terms int, n_found bigint"
    tiles = tiled_vertices.groupBy("tile").cogroup(tiled_queries.groupBy("tile"))
    tile_hits = materialize(
        tiles.applyInArrow(
            lambda left, right: _search_tile(left, right, tiebreakers, k), schema
        )
    )
    hit_counts = tile_hits.groupBy("query").agg(F.sum("n_found").alias("n_hits"))
    top_hits = top_k(
        tile_hits.drop("n_found"), ["query"], [F.desc("telling_terms"), *tiebreakers], k
    )
    return join_aggregate(requests, top_hits.join(hit_counts, "query"), "query")


def _assign_tiles(
    vertices: DataFrame, queries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a `tile` column to the vertices and queries, salting frequent terms to limit skew.

    A query is replicated to every `slice` of its rarest `term`. A vertex goes to one slice per term, by its id hash.
    """
    rarest_terms = materialize(
        queries.groupBy("term", "count").agg(F.count("*").alias("n_queries"))
    )
    sizes = [F.col("count") + F.col("n_queries"), F.octet_length("term")]
    n_rows, n_bytes = rarest_terms.agg(
        *[coalesce_zero(F.sum(size)) for size in sizes]
    ).first()
    n_tiles = (
        n_rows // ROWS_PER_TILE + queries.sparkSession.sparkContext.defaultParallelism
    )
    n_slices = F.ceil(F.col("count") / ROWS_PER_TILE).alias("n_slices")
    id_hash = F.xxhash64("vertex_id")
    tile = F.pmod(F.xxhash64("term", "slice"), n_tiles)

    term_slices = rarest_terms.select("term", n_slices)
    postings = vertices.select("vertex_id", F.explode("terms").alias("term"))
    postings = postings.join(
        (
            F.broadcast(term_slices)
            if n_bytes <= MAX_BROADCAST_QUERY_BYTES
            else term_slices
        ),
        "term",
    )
    postings = postings.withColumns(
        {"draw": id_hash, "slice": F.pmod(id_hash, "n_slices")}
    )
    tile_sets = postings.groupBy("draw").agg(F.collect_set(tile).alias("tiles"))
    tiled_vertices = (
        vertices.withColumn("draw", id_hash)
        .join(tile_sets, "draw")
        .withColumn("tile", F.explode("tiles"))
    )
    slices = queries.select("query", "term", n_slices).withColumn(
        "slice", F.expr("explode(sequence(0, n_slices - 1))")
    )
    return tiled_vertices.drop("tiles"), slices.withColumn("tile", tile).drop("term")


def _search_tile(
    vertices: pa.Table, queries: pa.Table, tiebreakers: list[str], k: int
) -> pa.Table:
    """Return each query's top k hits in its slice. `n_found` is the slice's hit count on the first row, otherwise 0."""
    vertices = vertices.sort_by(
        [(name, "ascending") for name in tiebreakers], null_placement="at_start"
    )
    term_lists = pc.split_pattern(queries["query"], _SEPARATOR)
    vocabulary = pc.list_flatten(term_lists).unique()
    postings, boosted_postings = (
        _build_posting_lists(vertices[name], vocabulary)
        for name in ("terms", "telling")
    )
    id_hashes = vertices["draw"].to_numpy()

    query_indices, vertex_indices, top_scores, hit_counts = [], [], [], []
    slices = zip(
        term_lists.to_pylist(),
        queries["slice"].to_pylist(),
        queries["n_slices"].to_pylist(),
        strict=True,
    )
    for query_index, (query_terms, slice_id, n_slices) in enumerate(slices):
        hits, *other_postings = sorted(
            (postings[term] for term in query_terms), key=len
        )
        for posting_list in other_postings:
            hits = hits[_isin_sorted(hits, posting_list)]
        hits = hits[id_hashes[hits] % n_slices == slice_id]
        scores = sum(_isin_sorted(hits, boosted_postings[term]) for term in query_terms)
        if len(top_indices := np.argsort(-scores, kind="stable")[:k]):
            query_indices += [query_index] * len(top_indices)
            vertex_indices += hits[top_indices].tolist()
            top_scores += scores[top_indices].tolist()
            hit_counts += [len(hits)] + [0] * (len(top_indices) - 1)
    columns = {"query": queries["query"].take(pa.array(query_indices, pa.int64()))}
    columns |= {
        name: vertices[name].take(pa.array(vertex_indices, pa.int64()))
        for name in ("vertex_id", "name_length")
    }
    columns |= {
        "telling_terms": pa.array(top_scores, pa.int32()),
        "n_found": pa.array(hit_counts, pa.int64()),
    }
    return pa.table(columns)


def _build_posting_lists(
    term_lists: pa.ChunkedArray, vocabulary: pa.Array
) -> dict[str, np.ndarray]:
    """Map each vocabulary term to the sorted indices of the rows that contain it."""
    term_lists = term_lists.combine_chunks()
    codes = (
        pc.index_in(pc.list_flatten(term_lists), vocabulary).fill_null(-1).to_numpy()
    )
    order = np.argsort(codes, kind="stable")
    postings = np.split(
        pc.list_parent_indices(term_lists).to_numpy()[order],
        codes[order].searchsorted(range(len(vocabulary))),
    )
    return dict(zip(vocabulary.to_pylist(), postings[1:], strict=True))


def _isin_sorted(values: np.ndarray, sorted_array: np.ndarray) -> np.ndarray:
    if not len(sorted_array):
        return np.zeros(len(values), bool)
    return sorted_array.take(sorted_array.searchsorted(values), mode="clip") == values
