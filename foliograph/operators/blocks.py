"""Iterative passes over a sparse matrix in which each row needs a vector for each of its columns.

Rows are hash-partitioned into blocks and columns into shards, and both are serialized once. In each pass, a shard sends
each block one message with the vectors of their shared columns and receives one reply. Both sides use the same column
order, so no keys are shuffled, and a column's vector is sent once per block regardless of how many rows use it.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.sources.scratch import materialize_all

COLUMNS_PER_SHARD = 20_000
# Blocks are processed in runs: chunks of complete rows with roughly this many entries.
ENTRIES_PER_RUN = 20_000

_ROUTES = "shard bigint, blocks array<bigint>, places array<binary>"
_VECTORS = f"{_ROUTES}, vectors binary, totals array<double>"
_MESSAGES = "block bigint, shard bigint, places binary, vectors binary"

# A chunk of entries in columnar form: one array per field, ordered by matrix row.
Run = dict[str, np.ndarray]


class BlockMatrix:
    """A sparse matrix built from materialized entries with non-null `row` and `column` keys and any numeric fields."""

    def __init__(
        self,
        entries: DataFrame,
        row: str,
        column: str,
        n_columns: int,
        entries_per_block: int,
    ):
        n_cores = entries.sparkSession.sparkContext.defaultParallelism
        self._row, self._column = row, column
        block_id = F.pmod(
            F.xxhash64(row), max(entries.count() // entries_per_block + 1, n_cores)
        )
        shard_id = F.pmod(F.xxhash64(column), n_columns // COLUMNS_PER_SHARD + 1)
        bucketed = entries.withColumns({"block": block_id, "shard": shard_id})
        blocks = bucketed.groupBy("block").applyInArrow(
            lambda block: _pack_block(block, row, column),
            "block bigint, entries binary",
        )
        shards = (
            bucketed.select("shard", "block", column)
            .repartition("shard")
            .distinct()
            .groupBy("shard")
        )
        keys_ddl = f"keys array<{entries.schema[column].dataType.simpleString()}>"
        shards = shards.applyInArrow(
            lambda routes: _pack_shard(routes, column), f"{_ROUTES}, {keys_ddl}"
        )
        self._blocks, self._shards = materialize_all(blocks, shards)

    def column_sums(
        self,
        give: Callable[[Run, np.ndarray], np.ndarray],
        vectors: DataFrame | None = None,
    ) -> DataFrame:
        """Sum the output of `give` by column and return packed vectors, with each shard's overall sum in `totals`.

        `give` takes a run and each entry's column vector from a previous pass, if any. It returns one vector per entry.
        """
        replies = self._per_block(partial(_compute_replies, give), vectors, _MESSAGES)
        return replies.groupBy("shard").applyInArrow(_sum_replies, _VECTORS)

    def map_runs(
        self,
        func: Callable[[Run, np.ndarray], pa.Table],
        vectors: DataFrame,
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each run and its entries' column vectors, and concatenate the results."""

        def map_block(runs: list[Run], known: np.ndarray, _: pa.Table) -> pa.Table:
            return pa.concat_tables(func(run, known[run["slot"]]) for run in runs)

        return self._per_block(map_block, vectors, schema)

    def unpacked(self, vectors: DataFrame, name: str) -> DataFrame:
        """Unpack `vectors` into one row per matrix column, with its vector in the `name` column."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for keys, packed in zip(*batch.columns, strict=True):
                    matrix = np.frombuffer(packed.as_py()).reshape(len(keys), -1)
                    yield pa.record_batch(
                        {"key": keys.values, "vector": to_list_array(matrix)}
                    )

        key_type = self._shards.schema["keys"].dataType.elementType.simpleString()
        keyed_vectors = self._shards.join(vectors, "shard").select("keys", "vectors")
        return keyed_vectors.mapInArrow(
            unpack, f"key {key_type}, vector array<double>"
        ).toDF(self._column, name)

    def _per_block(
        self, func: Callable, vectors: DataFrame | None, schema: str
    ) -> DataFrame:
        row = self._row

        def process_block(block: pa.Table, messages: pa.Table) -> pa.Table:
            messages = messages.sort_by("shard")
            column_vectors = np.concatenate(
                [shard_vectors for _, shard_vectors in _unpack_messages(messages)]
            )
            return func(_split_into_runs(block, row), column_vectors, messages)

        if vectors is None:
            vectors = self._shards.drop("keys").selectExpr(
                "*", "X'' AS vectors", "array_repeat(0D, 0) AS totals"
            )
        messages = vectors.mapInArrow(_build_messages, _MESSAGES).groupBy("block")
        return (
            self._blocks.groupBy("block")
            .cogroup(messages)
            .applyInArrow(process_block, schema)
        )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a dense matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32), matrix.ravel()
    )


def _pack_block(block: pa.Table, row: str, column: str) -> pa.Table:
    """Serialize a block, replacing each column key with `slot`, its index in the block's (shard, key) order."""
    keys = (
        block.group_by(["shard", column])
        .aggregate([])
        .sort_by([("shard", "ascending"), (column, "ascending")])
    )
    slots = pc.index_in(block[column], keys[column])
    entries = block.drop_columns(["block", "shard", column]).append_column(
        "slot", slots
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, entries.schema, options=options) as writer:
        writer.write_table(
            entries.sort_by(
                [(row, "ascending"), ("slot", "ascending")]
            ).combine_chunks()
        )
    return pa.table(
        {"block": block["block"][:1], "entries": [sink.getvalue().to_pybytes()]}
    )


def _pack_shard(routes: pa.Table, column: str) -> pa.Table:
    """Build a shard's routing table: its sorted keys and the indices (`places`) of the keys each block uses."""
    routes = routes.sort_by([("block", "ascending"), (column, "ascending")])
    keys = routes[column].unique().sort()
    blocks, starts = np.unique(routes["block"].to_numpy(), return_index=True)
    indices = [
        chunk.tobytes()
        for chunk in np.split(pc.index_in(routes[column], keys).to_numpy(), starts[1:])
    ]
    key_list = pa.ListArray.from_arrays([0, len(keys)], keys)
    return pa.table(
        {
            "shard": routes["shard"][:1],
            "blocks": [blocks],
            "places": [indices],
            "keys": key_list,
        }
    )


def _split_into_runs(block: pa.Table, row: str) -> list[Run]:
    entries = pa.ipc.open_stream(block["entries"][0].as_py()).read_all()
    arrays = {name: entries[name].to_numpy() for name in entries.column_names}
    starts = np.unique(arrays[row].searchsorted(arrays[row][::ENTRIES_PER_RUN]))
    return [
        {name: values[start:end] for name, values in arrays.items()}
        for start, end in pairwise([*starts, None])
    ]


def _build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        indices = [np.frombuffer(packed, np.int32) for packed in shard["places"]]
        vectors = np.frombuffer(shard["vectors"]).reshape(
            max(idx[-1] for idx in indices) + 1, len(shard["totals"])
        )
        routes = {
            "block": shard["blocks"],
            "shard": [shard["shard"]] * len(indices),
            "places": shard["places"],
        }
        yield pa.record_batch(
            routes | {"vectors": [vectors[idx].tobytes() for idx in indices]}
        )


def _unpack_messages(messages: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for packed_indices, packed_vectors in zip(
        messages["places"], messages["vectors"], strict=True
    ):
        indices = np.frombuffer(packed_indices.as_py(), np.int32)
        vectors = np.frombuffer(packed_vectors.as_py())
        yield indices, vectors.reshape(len(indices), len(vectors) // len(indices))


def _compute_replies(
    give: Callable, runs: list[Run], known: np.ndarray, messages: pa.Table
) -> pa.Table:
    sums = None
    for run in runs:
        contributions = give(run, known[run["slot"]])
        if sums is None:
            sums = np.zeros((len(known), contributions.shape[1]))
        slots, inverse = np.unique(run["slot"], return_inverse=True)
        sums[slots] += np.stack(
            [np.bincount(inverse, weights) for weights in contributions.T], axis=1
        )
    ends = np.cumsum(
        pc.binary_length(messages["places"]).to_numpy() // np.dtype(np.int32).itemsize
    )
    packed = pa.array(
        (chunk.tobytes() for chunk in np.split(sums, ends[:-1])), pa.binary()
    )
    return messages.drop_columns("vectors").append_column("vectors", packed)


def _sum_replies(replies: pa.Table) -> pa.Table:
    replies = replies.sort_by("block")
    partial_sums = list(_unpack_messages(replies))
    sums = np.zeros(
        (
            max(indices[-1] for indices, _ in partial_sums) + 1,
            partial_sums[0][1].shape[1],
        )
    )
    for indices, vectors in partial_sums:
        sums[indices] += vectors
    routes = {
        "blocks": [replies["block"].to_pylist()],
        "places": [replies["places"].to_pylist()],
    }
    aggregates = {"vectors": [sums.tobytes()], "totals": [sums.sum(axis=0)]}
    return pa.table({"shard": replies["shard"][:1]} | routes | aggregates)
