"""Ranking within groups, without sorting any large group in a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliograph.operators.joins import join_aggregate
from foliograph.sources.scratch import materialize, materialize_all

Order = list[Column | str]

# Maximum group size to number with a window function in a single task.
MAX_WINDOW_ROWS = 100_000


def top_k(rows: DataFrame, groups: list[str], order: Order, k: int) -> DataFrame:
    """Return the first k rows of each group, with a 1-based `rank`.

    Spark applies a limit on `row_number` both before and after the shuffle, so each task emits at
    most k rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def top_k_with_total(
    rows: DataFrame, groups: list[str], order: Order, k: int, total_col: str
) -> DataFrame:
    """Return the `top_k` rows, with each group's total row count in `total_col`."""
    group_sizes = rows.groupBy(*groups).agg(F.count("*").alias(total_col))
    return top_k(rows, groups, order, k).join(group_sizes, groups)


def first_per(rows: DataFrame, groups: list[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_k(rows, groups, order, 1).drop("rank")


def latest_per_group(records: DataFrame, groups: list[str]) -> DataFrame:
    """Return the latest record in each group by (received_at, record_id)."""
    return first_per(records, groups, [F.desc("received_at"), F.desc("record_id")])


def hash_sample(rows: DataFrame, key: list[Column | str], n: int) -> DataFrame:
    """Return the n rows with the lowest key hash, ordered by that hash.

    A plain limit would collect n rows from every partition. Counting the rows first allows all but about 2n of
    them to be filtered out before the shuffle.
    """
    key_hash = F.xxhash64(*key)
    fraction = (2 * n + 100) / max(rows.count(), 1)
    return rows.filter(key_hash / 2.0**64 + 0.5 <= fraction).orderBy(key_hash).limit(n)


def add_group_row_numbers(
    rows: DataFrame, groups: list[str], order: Order, superset: DataFrame | None = None
) -> DataFrame:
    """Add each row's 0-based `position` within its group, and the `group_size`. Group keys must be non-null.

    Small groups are numbered with a window function, and oversized groups across multiple tasks. Oversized
    groups are detected by counting `rows`, or a `superset` of them that is cheaper to read.
    """
    group_sizes = (rows if superset is None else superset).groupBy(groups).count()
    skewed_keys = group_sizes.filter(F.col("count") > MAX_WINDOW_ROWS).select(groups)
    if skewed_keys.isEmpty():
        return _number_by_window(rows, groups, order)
    rows, skewed_keys = materialize_all(rows, skewed_keys)
    small_groups = _number_by_window(
        rows.join(skewed_keys, groups, "left_anti").select(rows.columns), groups, order
    )
    return small_groups.unionByName(
        _number_by_range(rows.join(skewed_keys, groups, "left_semi"), groups, order)
    )


def add_global_row_numbers(
    rows: DataFrame, order: Order, name: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers in sort order. Only one count per partition is collected to the driver."""
    sorted_rows = _sort_with_partition_positions(rows, order)
    partition_sizes = dict(sorted_rows.groupBy("_partition").count().collect())
    partition_starts = [start]
    for partition in range(max(partition_sizes, default=0)):
        partition_starts.append(
            partition_starts[-1] + partition_sizes.get(partition, 0)
        )
    partition_start = F.get(F.lit(partition_starts).cast("array<bigint>"), "_partition")
    return sorted_rows.select(
        *rows.columns, (partition_start + F.col("_offset")).alias(name)
    )


def link_to_min_node(rows: DataFrame, groups: list[str], node: str) -> DataFrame:
    """Return (node, other) edges from each node to its group's minimum node: n - 1 edges instead of all pairs."""
    node_bounds = rows.groupBy(*groups).agg(
        F.min(node).alias("other"), F.max(node).alias("_highest")
    )
    linked = join_aggregate(
        rows, node_bounds.filter("other < _highest").drop("_highest"), groups
    )
    return linked.select(F.col(node).alias("node"), "other").filter("node != other")


def _number_by_window(rows: DataFrame, groups: list[str], order: Order) -> DataFrame:
    ordered_window = Window.partitionBy(*groups).orderBy(*order)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    position = F.row_number().over(ordered_window).cast("bigint") - 1
    return rows.withColumns(
        {"position": position, "group_size": F.count("*").over(unbounded_window)}
    )


def _number_by_range(rows: DataFrame, groups: list[str], order: Order) -> DataFrame:
    """Range-partition each group across multiple partitions and number its rows within each partition.

    A window over the (group, partition) counts then gives the number of the group's rows in preceding partitions.
    """
    sorted_rows = _sort_with_partition_positions(rows, [*groups, *order])
    stats = sorted_rows.groupBy(*groups, "_partition").agg(
        F.min("_offset").alias("_start"), F.count("*").alias("_n")
    )
    group_window = Window.partitionBy(*groups)
    n_preceding = F.sum("_n").over(group_window.orderBy("_partition")) - F.col("_n")
    shifts = stats.select(
        *groups,
        "_partition",
        (n_preceding - F.col("_start")).alias("_shift"),
        F.sum("_n").over(group_window).alias("group_size"),
    )
    return sorted_rows.join(shifts, [*groups, "_partition"]).select(
        *rows.columns,
        (F.col("_offset") + F.col("_shift")).alias("position"),
        "group_size",
    )


def _sort_with_partition_positions(rows: DataFrame, order: Order) -> DataFrame:
    """Sort globally and add each row's partition id and offset, materialized to stay stable across task retries."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The lower 33 bits of this id are the row's index within its partition.
    offset = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return materialize(
        sorted_rows.withColumns(
            {"_partition": F.spark_partition_id(), "_offset": offset}
        )
    )
