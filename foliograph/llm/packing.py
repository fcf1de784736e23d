"""Best-fit bin packing of documents into training sequences, placing related documents in separate bins."""

from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.llm.frames import repartition_by_keys
from foliograph.llm.tokens import bpe_token_count, bpe_token_ids
from foliograph.operators.joins import join_aggregate
from foliograph.operators.ranking import add_group_row_numbers
from foliograph.sources.scratch import materialize

# A bin's id is shard * _BINS_PER_SHARD plus its index within the shard.
_BINS_PER_SHARD = 2**24
# Sort priority bonus for chunks from the most frequent source, as a fraction of bin capacity.
_CONFLICT_PRIORITY = 0.25

Item = tuple[int, Hashable, Hashable]


def pack_texts(docs: DataFrame, ranks_file: str | None = None, **options) -> DataFrame:
    """Run `pack_documents` on (doc_id, text, source) rows, using `bpe_token_count` and clustering identical texts."""
    n_tokens = bpe_token_count(ranks_file=ranks_file).alias("n_tokens")
    return pack_documents(
        docs.select("doc_id", n_tokens, "source", _cluster()), **options
    )


def token_sequences(
    docs: DataFrame, chunks: DataFrame, ranks_file: str | None = None
) -> DataFrame:
    """Build (bin_id, tokens, doc_ids, offsets) sequences from the documents and their `pack_texts` bin assignments.

    Chunks are joined to their text on both id and text hash, since 64-bit hashes collide across billions of texts.
    """
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    texts = docs.select(id_hash, _cluster(), "text").distinct()
    tokens = texts.select(
        "id_hash", "cluster", bpe_token_ids(ranks_file=ranks_file).alias("tokens")
    )
    chunk_tokens = F.slice("tokens", F.col("token_start") + 1, F.col("n_tokens")).alias(
        "tokens"
    )
    assigned_chunks = chunks.filter("bin_id IS NOT NULL").select("*", id_hash)
    chunks_by_bin = join_aggregate(
        assigned_chunks, tokens, ["id_hash", "cluster"]
    ).groupBy("bin_id")
    bins = chunks_by_bin.agg(
        F.sort_array(
            F.collect_list(F.struct("bin_offset", "doc_id", chunk_tokens))
        ).alias("parts")
    )
    return bins.selectExpr(
        "bin_id",
        "flatten(parts.tokens) AS tokens",
        "parts.doc_id AS doc_ids",
        "parts.bin_offset AS offsets",
    )


def pack_documents(
    docs: DataFrame,
    capacity: int = 2_048,
    separate_sources: bool = True,
    pieces_per_shard: int = 5_000,
) -> DataFrame:
    """Pack (doc_id, n_tokens, source, cluster) rows into bins of `capacity` tokens.

    Returns one row per chunk: (bin_id, bin_offset, doc_id, copy, token_start, n_tokens, source, cluster). Only
    documents longer than `capacity` are split, into full-size chunks plus a remainder, and every token is packed
    exactly once. No bin contains two chunks from the same duplicate cluster or, with `separate_sources`, the same source.

    Chunks are hash-partitioned into shards of about `pieces_per_shard`, which also spreads large sources and clusters
    evenly. Each shard is packed independently, prioritising large chunks with many conflicts and breaking ties by
    doc_id, so the result does not depend on the input partitioning.

    A null source or cluster never conflicts. Every row is packed, even with a null doc_id; rows with duplicate ids are
    distinguished by a zero-based `copy` index. A document with a zero or null token count produces one row with a null
    bin_id and 0 tokens. Extra columns are ignored, and empty input produces empty output.
    """
    if capacity < 1 or not 0 < pieces_per_shard <= _BINS_PER_SHARD // 2:
        raise ValueError(
            f"capacity must be positive, and pieces_per_shard from 1 to {_BINS_PER_SHARD // 2}."
        )
    length = F.greatest(F.col("n_tokens").cast("bigint"), F.lit(0)).alias("length")
    doc_sizes = materialize(
        docs.select(
            "doc_id", F.xxhash64("doc_id").alias("id_hash"), length, "source", "cluster"
        )
    )
    n_chunks = (
        doc_sizes.agg(
            F.sum(F.greatest(F.ceil(F.col("length") / capacity), F.lit(1)))
        ).first()[0]
        or 0
    )
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(capacity)
    )
    numbered_docs = add_group_row_numbers(
        doc_sizes, ["id_hash"], ["length", "source", "cluster"]
    )
    chunks = numbered_docs.withColumn("token_start", F.explode(chunk_starts)).select(
        F.lit(None).cast("bigint").alias("bin_id"),
        F.lit(None).cast("bigint").alias("bin_offset"),
        "doc_id",
        F.col("position").alias("copy"),
        "token_start",
        F.least(F.col("length") - F.col("token_start"), F.lit(capacity)).alias(
            "n_tokens"
        ),
        "source",
        "cluster",
    )

    def pack_shard(key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        shard = shard.drop_columns("shard").sort_by(
            [(name, "ascending") for name in ("doc_id", "copy", "token_start")]
        )
        sources = (
            shard["source"].to_pylist() if separate_sources else [None] * shard.num_rows
        )
        items = list(
            zip(
                shard["n_tokens"].to_pylist(),
                sources,
                shard["cluster"].to_pylist(),
                strict=True,
            )
        )
        order = [
            i for i in _order_by_size_and_conflicts(items, capacity) if items[i][0]
        ]
        bin_ids = [None] * len(items)
        offsets = [None] * len(items)
        first_bin_id = key[0].as_py() * _BINS_PER_SHARD
        for i, (bin_index, offset) in zip(
            order, pack_best_fit([items[i] for i in order], capacity), strict=True
        ):
            bin_ids[i], offsets[i] = first_bin_id + bin_index, offset
        shard = shard.set_column(0, "bin_id", pa.array(bin_ids, pa.int64()))
        return shard.set_column(1, "bin_offset", pa.array(offsets, pa.int64()))

    shard_id = F.pmod(
        F.xxhash64("doc_id", "copy", "token_start"), n_chunks // pieces_per_shard + 1
    )
    sharded = repartition_by_keys(chunks.withColumn("shard", shard_id), ["shard"])
    return sharded.groupBy("shard").applyInArrow(pack_shard, chunks.schema)


def pack_best_fit(items: Iterable[Item], capacity: int) -> list[tuple[int, int]]:
    """Return a (bin, offset) for each (size, source, cluster), using the best-fitting conflict-free bin or a new one.

    Open bins are sorted by remaining capacity, and each tracks its sources and clusters in two bitmasks. The search
    starts at the first bin with enough capacity and scans forward until neither bitmask conflicts with the item. Ties
    are broken by the lowest bin index.
    """
    source_bits = _make_bit_allocator()
    cluster_bits = _make_bit_allocator()
    open_bins = []
    bin_counter = count()
    assignments = []
    for size, source, cluster in items:
        source_bit = source_bits[source]
        cluster_bit = cluster_bits[cluster]
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_index, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[i]
                break
        else:
            remaining = capacity
            bin_index = next(bin_counter)
            source_mask = 0
            cluster_mask = 0
        assignments.append((bin_index, capacity - remaining))
        if remaining > size:
            insort(
                open_bins,
                (
                    remaining - size,
                    bin_index,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
    return assignments


def _cluster() -> Column:
    return F.xxhash64("text").alias("cluster")


def _order_by_size_and_conflicts(items: list[Item], capacity: int) -> list[int]:
    """Return item indices in descending order of size plus weighted conflict count (based on Muritiba et al., 2010).

    Sorting by size alone would leave a large source's short chunks until all other bins are full, so each would need
    its own bin.
    """
    source_counts = Counter(source for _, source, _ in items if source is not None)
    conflict_weight = (
        _CONFLICT_PRIORITY * capacity / max(source_counts.values(), default=1)
    )
    return sorted(
        range(len(items)),
        key=lambda i: -items[i][0] - conflict_weight * source_counts[items[i][1]],
    )


def _make_bit_allocator() -> dict[Hashable, int]:
    """Return a mapping that assigns each new key a unique bit, avoiding false conflicts in bitmasks. None maps to 0."""
    positions = count()
    return defaultdict(lambda: 1 << next(positions), {None: 0})
