"""Upserts into plain Parquet, at a cost that scales with batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from foliograph.operators.ranking import first_per
from foliograph.sources.folders import list_child_names, resolve_hadoop_path
from foliograph.sources.scratch import RollingTable
from foliograph.sources.store import Store
from foliograph.streaming.runtime import start

# Number of segments in one size tier that are compacted into a single segment of the next tier.
FAN_IN = 4


class UpsertTable:
    """A merge-on-read table stored as segments of consecutive batches. `merge` reduces them to the current rows.

    Compaction is size-tiered, so a row is rewritten about log(number of batches) times. Each segment is committed
    under the ID of its last batch, so a batch replayed after a failure overwrites its first attempt without creating
    duplicates. `merge` receives a `batch_id` column, must preserve all columns, and is applied repeatedly.

    Segments written by this instance are deleted one batch after they are compacted. Segments from earlier runs
    are never deleted; `superseded` lists the obsolete ones.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        self.store = store
        self.name = name
        self.merge = merge
        self._schema = f"{schema}, batch_id bigint"
        self._batch = RollingTable()
        self._own_pieces: dict[int, str] = {}

    @classmethod
    def by_key(
        cls, store: Store, name: str, schema: str, key: list[str]
    ) -> UpsertTable:
        """Create a table that keeps the row from the latest batch for each key."""
        return cls(
            store, name, schema, lambda df: first_per(df, key, [F.desc("batch_id")])
        )

    def follow(
        self,
        stream: DataFrame,
        interval: str | None,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> StreamingQuery:
        """Start a query that upserts a stream's new or changed rows, applying `transform` to each micro-batch."""
        writer = stream.writeStream.foreachBatch(
            lambda df, batch_id: self.upsert(transform(df), batch_id)
        )
        return start(writer.outputMode("update"), self.store, self.name, interval)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Can be passed directly to `foreachBatch`."""
        self._retire_own_pieces(batch_id)
        df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if segments_to_compact := set(_active_segments(batch_id - 1)) - set(
            _active_segments(batch_id)
        ):
            df = self.merge(
                self._read_pieces(sorted(segments_to_compact)).unionByName(
                    self._batch.advance(df)
                )
            )
        if batch_id not in self._started():
            self._own_pieces[batch_id] = f"{self.store.root}/{self._piece(batch_id)}"
        self.store.write(self._piece(batch_id), df)

    def read(self) -> DataFrame:
        """Merge the active segments and return the current rows."""
        return self.merge(self.unmerged_before(self._last_complete() + 1)).drop(
            "batch_id"
        )

    def unmerged_before(self, batch_id: int) -> DataFrame:
        """Return the stored rows of all batches before `batch_id`, skipping the merge to avoid a shuffle."""
        return self._read_pieces(_active_segments(batch_id - 1))

    def superseded(self) -> list[str]:
        """List the segment directories that are no longer needed for reads or restarts."""
        last_id = self._last_complete()
        obsolete = [
            seg
            for seg in self._started()
            if seg < last_id and seg not in _active_segments(last_id - 1)
        ]
        return [f"{self.store.root}/{self._piece(seg)}" for seg in obsolete]

    def _retire_own_pieces(self, batch_id: int) -> None:
        """Delete obsolete segments written by this instance.

        This is safe because a batch starts only after the previous one can no longer be replayed.
        """
        for seg in self._own_pieces.keys() - {
            batch_id,
            *_active_segments(batch_id - 1),
        }:
            file_system, path = resolve_hadoop_path(
                self.store.spark, self._own_pieces.pop(seg)
            )
            file_system.delete(path, True)

    def _read_pieces(self, segments: list[int]) -> DataFrame:
        spark = self.store.spark
        paths = [self.store.location(self._piece(seg)) for seg in segments]
        return spark.read.schema(self._schema).parquet(*paths)

    def _started(self) -> list[int]:
        return sorted(
            map(
                int,
                list_child_names(self.store.spark, f"{self.store.root}/{self.name}"),
            )
        )

    def _last_complete(self) -> int:
        return next(
            (
                seg
                for seg in reversed(self._started())
                if self.store.has(self._piece(seg))
            ),
            -1,
        )

    def _piece(self, batch_id: int) -> str:
        return f"{self.name}/{batch_id:08d}"


def _active_segments(last_batch_id: int) -> list[int]:
    """Return the IDs of the segments that cover batches 0 through `last_batch_id`."""
    segments = []
    n_batches = last_batch_id + 1
    span = 1
    while n_batches:
        while n_batches % (span * FAN_IN) == 0:
            span *= FAN_IN
        segments.append(n_batches - 1)
        n_batches -= span
    return segments
