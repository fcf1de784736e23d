"""Near-duplicate detection using MinHash LSH, signature filtering, exact verification and connected components.

Documents with identical shingle sets are collapsed into one. Edges within each LSH bucket are then found in two
passes, neither of which materializes all of the bucket's pairs as rows:

1. Compare each member with the bucket's leader (its lowest id). This is linear and connects large duplicate clusters.
2. Split buckets that still contain multiple components into tiles of bounded size. Each task compares members of
   different components within its tile and emits one edge per merge. No match is lost, regardless of bucket size.
   Pages that inflate a bucket only because they share a template are first pruned by their unique shingle counts.

Text is shuffled only for documents with similar signatures, and shingle sets are never persisted.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import coalesce_zero
from foliograph.llm.frames import (
    repartition_by_keys,
    deduplicate_by_doc_id,
    utf8_values,
    filter_by_ids,
    exclude_by_ids,
)
from foliograph.llm.minhash import MinHash, signature, signature_matrix
from foliograph.llm.stars import star_components
from foliograph.operators.joins import join_aggregate
from foliograph.operators.parallel import ensure_parallelism
from foliograph.sources.scratch import materialize

# Target block size in shingles. Each document adds a fixed overhead, which also bounds the documents per block.
BLOCK_WEIGHT = 1_000_000
_DOCUMENT_WEIGHT = 1_000

_BUCKET = ["band", "bucket"]
_TILE = [*_BUCKET, "row", "column"]
_OPEN, _APART, _CORE = range(3)


def near_duplicates(
    docs: DataFrame, scheme: MinHash = MinHash(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Cluster (doc_id, text) rows into near-duplicate groups, returning (doc_id, n_shingles, component_id, kept).

    component_id is the lowest doc_id in the document's connected component, and that document is marked as kept. Null
    texts and texts without words have no shingles and match nothing. Texts are never truncated. Null and duplicate ids
    are handled as in `deduplicate_by_doc_id`. Extra columns are ignored, and empty input produces empty output.
    """
    return _find_components(
        deduplicate_by_doc_id(docs.select("doc_id", "text")), scheme, block_weight
    )


def drop_near_duplicates(docs: DataFrame, scheme: MinHash = MinHash()) -> DataFrame:
    """Return the documents that `near_duplicates` marks as kept, with all their columns."""
    docs = deduplicate_by_doc_id(docs)
    components = _find_components(docs.select("doc_id", "text"), scheme, BLOCK_WEIGHT)
    return exclude_by_ids(docs, components.filter("NOT kept").select("doc_id"))


def _find_components(texts: DataFrame, scheme: MinHash, block_weight: int) -> DataFrame:
    sketches = materialize(_compute_sketches(ensure_parallelism(texts), scheme))
    distinct_sets = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    members = materialize(_bucket_members(distinct_sets, scheme))
    roots = star_components(_leader_links(members, distinct_sets, texts, scheme))
    members = materialize(
        _unresolved_bucket_members(members, distinct_sets, roots, block_weight)
    )
    tiles = _replicate_to_tiles(
        _prune_by_unique_shingles(members, texts, scheme), distinct_sets, block_weight
    )
    roots = star_components(roots.union(_tile_links(tiles, texts, scheme)))

    labels = distinct_sets.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    labelled = sketches.join(
        labels.select("digest", F.coalesce("root", "doc_id").alias("root")),
        "digest",
        "left",
    )
    component = F.coalesce("root", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Return (doc_id, n_shingles, digest, signature), where digest is a 128-bit hash of the full shingle set."""
    a, b = scheme.hash_family()
    sketch_type = pa.struct(
        [
            ("n_shingles", pa.int64()),
            ("digest", pa.binary()),
            ("signature", pa.binary()),
        ]
    )

    @F.arrow_udf("n_shingles long, digest binary, signature binary")
    def compute_sketch(text_batch: pa.Array) -> pa.Array:
        shingle_sets = map(scheme.shingles, utf8_values(text_batch))
        return pa.array(
            [
                (len(s), xxhash.xxh3_128_digest(s), signature(s, a, b))
                for s in shingle_sets
            ],
            sketch_type,
        )

    return texts.select("doc_id", compute_sketch("text").alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _bucket_members(distinct_sets: DataFrame, scheme: MinHash) -> DataFrame:
    """Return (band, bucket, doc_id, leader) for every LSH bucket member except the leader, the bucket's lowest id."""
    band_bytes = 2 * scheme.band_size
    band_hashes = [
        F.xxhash64(F.substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(scheme.n_bands)
    ]
    bucketed = distinct_sets.select(
        "doc_id", F.posexplode(F.array(band_hashes)).alias(*_BUCKET)
    )
    leaders = bucketed.groupBy(_BUCKET).agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return join_aggregate(
        bucketed, leaders.filter("size > 1").drop("size"), _BUCKET
    ).filter("doc_id > leader")


def _leader_links(
    members: DataFrame, distinct_sets: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    min_matches = scheme.least_agreement()

    @F.arrow_udf("boolean")
    def are_signatures_similar(
        member_batch: pa.Array, leader_batch: pa.Array
    ) -> pa.Array:
        left, right = (
            signature_matrix(batch.to_pylist(), scheme.n_hashes)
            for batch in (member_batch, leader_batch)
        )
        return pa.array((left == right).sum(axis=1) >= min_matches)

    @F.arrow_udf("boolean")
    def are_texts_similar(member_batch: pa.Array, leader_batch: pa.Array) -> pa.Array:
        pairs = zip(utf8_values(member_batch), utf8_values(leader_batch), strict=True)
        is_similar = [
            scheme.are_similar(scheme.shingles(left), [scheme.shingles(right)])[0]
            for left, right in pairs
        ]
        return pa.array(is_similar, pa.bool_())

    def filter_pairs(pairs: DataFrame, values: DataFrame, predicate) -> DataFrame:
        joined = pairs.join(values.toDF("doc_id", "own"), "doc_id").join(
            values.toDF("leader", "leaders"), "leader"
        )
        return joined.filter(predicate("own", "leaders")).select("doc_id", "leader")

    pairs = members.select("doc_id", "leader").distinct()
    candidates = materialize(
        filter_pairs(
            pairs, distinct_sets.select("doc_id", "signature"), are_signatures_similar
        )
    )
    candidate_texts = materialize(
        filter_by_ids(texts, candidates.select(F.explode(F.array("doc_id", "leader"))))
    )
    return filter_pairs(candidates, candidate_texts, are_texts_similar)


def _unresolved_bucket_members(
    members: DataFrame, distinct_sets: DataFrame, roots: DataFrame, block_weight: int
) -> DataFrame:
    """Return the members of buckets with multiple components, adding `component`, `weight` and `standing` columns.

    `standing` is null if the bucket fits in one block. In an oversized bucket it is `_CORE` for the component with the
    highest weight and `_OPEN` for the rest. Oversized buckets with the same core component overlap heavily, so they
    are merged into a single bucket in band 0.
    """
    weighted_sets = distinct_sets.join(
        roots.toDF("doc_id", "root"), "doc_id", "left"
    ).select(
        "doc_id",
        F.coalesce("root", "doc_id").alias("component"),
        (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"),
    )
    labelled = members.drop("leader").join(weighted_sets, "doc_id")
    component_weights = labelled.groupBy(*_BUCKET, "component").agg(
        F.sum("weight").alias("weight")
    )
    bucket_stats = component_weights.groupBy(_BUCKET).agg(
        F.sum("weight").alias("total"),
        F.max(F.struct("weight", "component")).alias("core"),
    )
    is_oversized = F.col("total") > block_weight
    core_component = F.col("core.component")
    bucket_cols = {
        "band": F.when(is_oversized, 0).otherwise(F.col("band")),
        "bucket": F.when(is_oversized, F.xxhash64(core_component)).otherwise(
            F.col("bucket")
        ),
        "standing": F.when(
            is_oversized,
            F.when(F.col("component") == core_component, _CORE).otherwise(_OPEN),
        ),
    }
    unresolved = join_aggregate(
        labelled, bucket_stats.filter("total > core.weight"), _BUCKET
    ).withColumns(bucket_cols)
    return unresolved.drop("total", "core").distinct()


def _prune_by_unique_shingles(
    members: DataFrame, texts: DataFrame, scheme: MinHash
) -> DataFrame:
    """Prune oversized buckets by counting the shingles unique to each member. No true matches are lost.

    At similarity threshold t, a set is dropped if its fraction of unique shingles exceeds 1 - t, since it cannot match
    anything. In a matching pair, that fraction is at most (1 - t) / (1 + t) for the smaller set, so sets above this
    bound are marked `_APART` and need not be compared with each other.
    """
    oversized_bucket_docs = members.filter("standing IS NOT NULL").select("doc_id")
    if oversized_bucket_docs.isEmpty():
        return members

    @F.arrow_udf("array<bigint>")
    def compute_shingles(text_batch: pa.Array) -> pa.Array:
        return pa.array(
            [scheme.shingles(text).view(np.int64) for text in utf8_values(text_batch)],
            pa.list_(pa.int64()),
        )

    doc_shingles = filter_by_ids(texts, oversized_bucket_docs).select(
        "doc_id", F.explode(compute_shingles("text")).alias("shingle")
    )
    unique_shingles = (
        doc_shingles.groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
        .filter("n = 1")
    )
    with_counts = members.join(
        unique_shingles.groupBy("doc_id").agg(F.count("*").alias("n_own")),
        "doc_id",
        "left",
    )
    n_unique = F.when(F.col("standing") == _OPEN, coalesce_zero("n_own")).otherwise(0)
    scaled_limit = (100 - scheme.percent) * (F.col("weight") - _DOCUMENT_WEIGHT)
    status = F.when((100 + scheme.percent) * n_unique > scaled_limit, _APART).otherwise(
        F.col("standing")
    )
    return materialize(
        with_counts.filter(100 * n_unique <= scaled_limit)
        .withColumn("standing", status)
        .drop("n_own")
    )


def _replicate_to_tiles(
    members: DataFrame, distinct_sets: DataFrame, block_weight: int
) -> DataFrame:
    """Replicate each member to every tile (pair of blocks) that includes its block.

    A bucket's members are grouped by `standing` and hashed into blocks. `_OPEN` blocks are paired with all blocks, and
    the others only with blocks of a different `standing`. A large group that is already connected (`_CORE`) or has no
    internal matches (`_APART`) therefore costs only its size times the number of remaining members.
    """
    members = members.fillna(_OPEN, ["standing"])
    statuses = [_OPEN, _APART, _CORE]
    status = F.col("standing")
    block_counts = [
        F.ceil(F.sum((status == value).cast("int") * F.col("weight")) / block_weight)
        for value in statuses
    ]
    layouts = members.groupBy(_BUCKET).agg(
        F.array(*accumulate(block_counts, initial=F.lit(0))).alias("starts")
    )
    start, end, n_blocks = (
        F.get("starts", i) for i in (status, status + 1, len(statuses))
    )
    n_skipped = F.when(status == _OPEN, 0).otherwise(end - start)
    blocks = join_aggregate(
        members.join(distinct_sets.select("doc_id", "signature"), "doc_id"),
        layouts,
        _BUCKET,
    )
    replica_indices = F.sequence(F.lit(0), n_blocks - n_skipped - 1)
    blocks = blocks.filter(n_blocks > n_skipped).withColumn(
        "turn", F.explode(replica_indices)
    )
    block = start + F.pmod(F.xxhash64("doc_id"), end - start)
    other_block = F.col("turn") + F.when(F.col("turn") < start, 0).otherwise(n_skipped)
    tile_cols = {
        "row": F.least(block, other_block),
        "column": F.greatest(block, other_block),
        "block": block,
    }
    return blocks.withColumns(tile_cols).select(
        *_TILE, "block", "doc_id", "component", "signature"
    )


def _tile_links(tiles: DataFrame, texts: DataFrame, scheme: MinHash) -> DataFrame:
    """Return edges between components. Tiles are filtered by signature before text is joined for exact verification."""
    min_matches = scheme.least_agreement()

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(tile.num_rows, bool)
        for member, candidates in _candidate_pairs(
            tile, tile["component"].to_numpy(), scheme, min_matches
        ):
            is_candidate[member] = is_candidate[candidates] = True
        return tile.filter(is_candidate)

    def verify_and_merge(tile: pa.Table) -> pa.Table:
        shingle_sets = [scheme.shingles(text) for text in utf8_values(tile["text"])]
        old_labels = tile["component"].to_numpy()
        new_labels = old_labels.copy()
        for member, candidates in _candidate_pairs(
            tile, new_labels, scheme, min_matches
        ):
            matches = candidates[
                scheme.are_similar(
                    shingle_sets[member], [shingle_sets[i] for i in candidates]
                )
            ]
            new_labels[np.isin(new_labels, new_labels[matches])] = new_labels[member]
        edges = np.unique(
            np.stack([old_labels, new_labels])[:, old_labels != new_labels], axis=1
        ).astype(np.int64)
        return pa.table({"node": edges[0], "root": edges[1]})

    filtered_tiles = materialize(
        repartition_by_keys(tiles, _TILE)
        .groupBy(_TILE)
        .applyInArrow(filter_candidates, tiles.schema)
    )
    with_text = filtered_tiles.join(
        filter_by_ids(texts, filtered_tiles.select("doc_id")), "doc_id"
    )
    return (
        repartition_by_keys(with_text, _TILE)
        .groupBy(_TILE)
        .applyInArrow(verify_and_merge, "node long, root long")
    )


def _candidate_pairs(
    tile: pa.Table, component_ids: np.ndarray, scheme: MinHash, min_matches: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the index of each row-block member with the indices of column-block members that have similar signatures.

    Pairs in the same component are skipped, and the caller may update `component_ids` during iteration. Pairs that also
    collide in an earlier band are skipped too, since that band handles them.
    """
    band, row_block, column_block = (
        tile[name][0].as_py() for name in ("band", "row", "column")
    )
    block_ids = tile["block"].to_numpy()
    signatures = signature_matrix(tile["signature"].to_pylist(), scheme.n_hashes)
    is_pending = block_ids == column_block
    for member in np.flatnonzero(block_ids == row_block):
        is_pending[member] = False
        candidates = np.flatnonzero(
            is_pending & (component_ids != component_ids[member])
        )
        hash_matches = signatures[candidates] == signatures[member]
        is_similar = hash_matches.sum(axis=1, dtype=np.int32) >= min_matches
        if is_similar.any():
            band_matches = hash_matches[is_similar].reshape(
                -1, scheme.n_bands, scheme.band_size
            )
            candidates = candidates[is_similar][
                ~band_matches[:, :band].all(axis=2).any(axis=1)
            ]
            if len(candidates):
                yield member, candidates
