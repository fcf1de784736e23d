"""Approximate nearest neighbour search by inner product, using a distributed kd-tree over projected vectors.

The top levels of the tree partition the vectors into cells, and each task builds the lower levels for one shard of a
cell. A query probes cells in order of projected distance, in rings (batches of cells) that grow by a factor of eight.
After each ring, the k-th best score sets both the stopping radius and the minimum score for hits in the next ring.
Each ring therefore yields a small multiple of k hits per query, regardless of how many cells it contains.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.llm.frames import repartition_by_keys
from foliograph.llm.kdtree import KdTree, box_distances
from foliograph.llm.projected_search import LeafSearch, Projection
from foliograph.operators.ranking import hash_sample, top_k
from foliograph.sources.scratch import materialize

# Maximum number of cells in the top-level tree. This also bounds the broadcast tables of cell sizes.
MAX_CELLS = 4_096
_RING_GROWTH = 8
_QUERIES_ROUTED_AT_ONCE = 64
_TILE = ["cell", "shard", "block"]


class VectorIndex:
    """Approximate nearest neighbour index over (vec_id, embedding) rows.

    Cell boundaries are fitted on a bounded sample: the `sample_size` vectors with the lowest hash. A cell with more
    than `shard_size` vectors (e.g. many duplicates of one vector) is hash-partitioned into shards. Each task searches
    one shard for up to about `block_size` queries. Each true neighbour is found with probability at least `confidence`.

    Rows with a null id are dropped from both the index and the queries, as are vectors that are null, empty, all zero
    or contain a null or non-finite value. Shorter vectors are zero-padded. Duplicate ids are resolved by keeping the
    lexicographically greatest vector. Extra columns are ignored, and an empty index or query set produces empty output.
    """

    def __init__(
        self,
        vectors: DataFrame,
        n_projections: int = 8,
        confidence: float = 0.95,
        shard_size: int = 8_192,
        block_size: int = 4_096,
        sample_size: int = 50_000,
        seed: int = 1,
    ):
        valid_vectors = materialize(_clean_vectors(vectors))
        norm = F.sqrt(
            F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        n_vectors, n_dims, max_norm = valid_vectors.agg(
            F.count("*"), F.max(F.size("embedding")), F.max(norm)
        ).first()
        projection = Projection.draw(
            n_dims or 1, max_norm or 1.0, n_projections, confidence, seed
        )
        projected = valid_vectors.select(
            "vec_id", _project_embedding(projection, projection.of_vectors)
        )
        sample = hash_sample(projected, [F.lit(seed), "vec_id"], sample_size).collect()
        points = np.frombuffer(b"".join(row.point for row in sample))
        tree = KdTree.fit(
            points.reshape(-1, n_projections),
            min(n_vectors // shard_size + 1, MAX_CELLS),
        )

        @F.arrow_udf("bigint")
        def assign_cell(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                tree.leaf_of(
                    projection.of_vectors(_embedding_matrix(embeddings, projection))
                )
            )

        self._projection = projection
        self._tree = tree
        self._block_size = block_size
        self._entries = materialize(
            valid_vectors.withColumn("cell", assign_cell("embedding"))
        )
        self._cells = self._entries.groupBy("cell").agg(
            F.ceil(F.count("*") / shard_size).alias("n_shards")
        )

    def search(self, queries: DataFrame, k: int = 20) -> DataFrame:
        """Return the top k neighbours found for each (vec_id, embedding) query as (query_id, rank, vec_id, score).

        The query's own id is excluded. score is the double-precision inner product of the original vectors. Ties are
        broken by ascending vec_id.
        """
        point = _project_embedding(self._projection, self._projection.of_queries)
        projected_queries = materialize(
            _clean_vectors(queries).select(
                F.col("vec_id").alias("query_id"), "embedding", point
            )
        )
        order = [F.desc("score"), "vec_id"]
        first_ring, *outer_rings = _probe_rings(len(self._tree.cuts) + 1)
        hits = self._search_cells(
            self._route(
                projected_queries.withColumn("floor", F.lit(-np.inf)), first_ring
            ),
            k,
        )
        for ring in outer_rings:
            top_hits = materialize(top_k(hits, ["query_id"], order, k))
            thresholds = top_hits.filter(F.col("rank") == k).select(
                "query_id", F.col("score").alias("floor")
            )
            routed_queries = self._route(
                projected_queries.join(thresholds, "query_id", "left"), ring
            )
            hits = top_hits.drop("rank").union(self._search_cells(routed_queries, k))
        return top_k(hits, ["query_id"], order, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _route(self, queries: DataFrame, ring: slice) -> DataFrame:
        """Route each query to the cells within its search radius, from the `ring` slice of cells sorted by distance."""
        projection = self._projection
        n_projections = self._projection.matrix.shape[1]
        boxes = self._tree.leaf_boxes(n_projections)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in pa.table(batch).to_batches(_QUERIES_ROUTED_AT_ONCE):
                    points = np.frombuffer(
                        b"".join(chunk["point"].to_pylist())
                    ).reshape(-1, n_projections)
                    distances = box_distances(points, *boxes)
                    cells = distances.argsort(axis=1, kind="stable")[:, ring]
                    norms = np.linalg.norm(
                        _embedding_matrix(chunk["embedding"], projection), axis=1
                    )
                    radii = projection.reach(norms, _score_thresholds(chunk))
                    rows, cols = np.nonzero(
                        ~(np.take_along_axis(distances, cells, axis=1) > radii[:, None])
                    )
                    yield chunk.drop_columns("point").take(rows).append_column(
                        "cell", pa.array(cells[rows, cols])
                    )

        return queries.mapInArrow(
            route_batches,
            queries.drop("point").withColumn("cell", F.lit(None).cast("bigint")).schema,
        )

    def _search_cells(self, routed_queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top k hits from every shard of the cells it was routed to."""
        projection = self._projection

        def search_tile(queries: pa.Table, entries: pa.Table) -> pa.Table:
            hits = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
            if queries.num_rows and entries.num_rows:
                query_vectors = _embedding_matrix(
                    queries["embedding"].combine_chunks(), projection
                )
                search = LeafSearch(
                    projection,
                    queries["query_id"].to_numpy(),
                    query_vectors,
                    _score_thresholds(queries),
                    k,
                )
                entries = entries.sort_by("vec_id")
                index_vectors = _embedding_matrix(
                    entries["embedding"].combine_chunks(), projection
                )
                hits = search.run(entries["vec_id"].to_numpy(), index_vectors)
            return pa.table(list(hits), ["query_id", "vec_id", "score"])

        block_counts = routed_queries.groupBy("cell").agg(
            F.ceil(F.count("*") / self._block_size).alias("n_blocks")
        )
        tile_grid = F.broadcast(materialize(block_counts.join(self._cells, "cell")))
        queries = _replicate_to_tiles(
            routed_queries.join(tile_grid, "cell"),
            "query_id",
            own="block",
            other="shard",
        )
        entries = _replicate_to_tiles(
            self._entries.join(tile_grid, "cell"), "vec_id", own="shard", other="block"
        )
        tiles = queries.groupBy(_TILE).cogroup(entries.groupBy(_TILE))
        return tiles.applyInArrow(
            search_tile, "query_id bigint, vec_id bigint, score double"
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < np.inf)
    with_ids = vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        F.col("vec_id").isNotNull()
    )
    valid_vectors = with_ids.filter(is_finite & F.exists("embedding", lambda x: x != 0))
    if valid_vectors.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return valid_vectors
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _project_embedding(
    projection: Projection, project_fn: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Return the projected embedding as a binary column.

    Query projections are materialized so that rounding differences cannot change the cell order between rings.
    """

    @F.arrow_udf("binary")
    def project_to_bytes(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            map(bytes, project_fn(_embedding_matrix(embeddings, projection))),
            pa.binary(),
        )

    return project_to_bytes("embedding").alias("point")


def _probe_rings(n_cells: int) -> list[slice]:
    rings = [slice(0, 1)]
    while (start := rings[-1].stop) < n_cells:
        rings.append(slice(start, start * _RING_GROWTH))
    return rings


def _replicate_to_tiles(df: DataFrame, id_col: str, own: str, other: str) -> DataFrame:
    """Hash-partition rows along the `own` axis of a cell's tile grid and replicate them along the `other` axis."""
    salted = df.withColumn(own, F.pmod(F.xxhash64(id_col), F.col(f"n_{own}s")))
    replicated = salted.withColumn(
        other, F.explode(F.sequence(F.lit(0), F.col(f"n_{other}s") - 1))
    )
    return repartition_by_keys(replicated.drop("n_blocks", "n_shards"), _TILE)


def _embedding_matrix(embeddings: pa.ListArray, projection: Projection) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padded or truncated to the length of the longest indexed vector."""
    lengths = embeddings.value_lengths().to_numpy()
    n_dims = len(projection.matrix) - 1
    matrix = np.zeros((len(lengths), lengths.max(initial=n_dims)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :n_dims]


def _score_thresholds(queries: pa.Table | pa.RecordBatch) -> np.ndarray:
    return queries["floor"].fill_null(-np.inf).to_numpy()
