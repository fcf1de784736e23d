"""Joins against aggregates, structured so that Spark can pick an efficient plan regardless of data size and skew."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Size of the prefilter bitmap in 64-bit words. With a million keys, the false positive rate is 3%.
SIEVE_WORDS = 2**19


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate grouped by the join key, such as per-group row counts.

    Spark splits a skewed join only if both sides come directly from a shuffle, and it skips the shuffle for
    an aggregate already partitioned by the key. `greatest(key, key)` keeps the value but hides that partitioning
    from the optimizer. This costs one extra shuffle of the aggregate, or nothing if either side can be broadcast.
    """
    keys = [on] if isinstance(on, str) else on
    return df.join(
        agg_df.withColumns({key: F.greatest(key, key) for key in keys}), keys, how
    )


def filter_aggregate_by_keys(
    agg_df: DataFrame, keys: DataFrame, on: list[str]
) -> DataFrame:
    """Filter an aggregate grouped by `on` to the rows whose key appears in `keys`.

    If `keys` comes from a table small enough to broadcast, Spark pushes the semi join below the aggregation.
    A small delivery or request batch then shuffles only the matching rows of a large table.
    """
    return agg_df.join(keys.select(on).distinct(), on, "left_semi")


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Return all rows whose key is in the materialized `keys`, plus a few false positives, without shuffling `df`.

    Use this before a join when `keys` is too large to broadcast, to keep most unmatched rows out of the shuffle.
    """
    return _flag_bitmap_matches(df, keys, on).filter("_passes").drop("_passes")


def semi_join(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Return exactly the rows whose key is in `keys`, applying `prefilter_by_keys` before the semi join."""
    return prefilter_by_keys(df, keys, on).join(keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Return exactly the rows whose key is not in `keys`. Reads both inputs twice, but joins only prefilter matches."""
    unmatched = _flag_bitmap_matches(df, keys, on).filter("NOT _passes").drop("_passes")
    return (
        prefilter_by_keys(df, keys, on)
        .join(keys, on, "left_anti")
        .unionByName(unmatched)
    )


def _flag_bitmap_matches(df: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Add `_passes`, true if the row's key hash is set in a bounded-size bitmap (single-hash Bloom filter) of keys."""
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in on]
    )
    word_index = F.pmod(F.shiftright(key_hash, 6), SIEVE_WORDS)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    return probed.select(
        *df.columns,
        (F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0).alias("_passes")
    )
