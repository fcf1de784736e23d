"""An exact Jaccard similarity self-join that never compares sets just because they share a frequent item.

With items sorted by ascending frequency, two similar sets must share some of their first few items (prefix
filtering; Xiao et al., 2008). This implementation requires two shared items (following Wang et al., 2012), since
a pair of rare items is a far more selective join key than one. Each candidate is then verified on the full sets.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.operators.cohorts import cohort_memberships, find_cohorts
from foliograph.operators.joins import join_aggregate
from foliograph.operators.pairs import tiled_pairs, with_group_size
from foliograph.operators.ranking import add_group_row_numbers
from foliograph.sources.scratch import materialize

# A set gets one hash bucket (colour) per this many items, rounded down to a power of two, with a minimum of one.
ITEMS_PER_COLOUR = 16


def find_similar_sets(
    memberships: DataFrame, owner: str, item: str, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Return (a, b, n_shared, similarity) for all owners a < b whose sets of distinct items meet both thresholds."""
    if min_shared < 2 or not Fraction(1, 8) <= threshold <= 1:
        raise ValueError(
            "Sets must share at least 2 items, and at least 1/8 of their union."
        )
    # Deduplicate identical sets into cohorts so that each is compared only once.
    cohorts = materialize(
        find_cohorts(memberships, owner, item).filter(F.col("n_groups") >= min_shared)
    )
    sets = cohort_memberships(memberships, cohorts, owner).select(
        "cohort", F.col(item).alias("item")
    )
    frequencies = memberships.groupBy(F.col(item).alias("item")).count()
    all_sets = memberships.withColumnRenamed(owner, "cohort")
    ranked = materialize(
        add_group_row_numbers(
            join_aggregate(sets, frequencies, "item"),
            ["cohort"],
            ["count", "item"],
            all_sets,
        )
    )

    matches = _verify(
        _generate_candidate_pairs(ranked, threshold, min_shared),
        ranked,
        threshold,
        min_shared,
    )
    for side in "xy":
        matches = matches.join(
            cohorts.select(
                F.col("cohort").alias(side), F.col(owner).alias(f"owner_{side}")
            ),
            side,
        )
    matches = matches.select(
        F.least("owner_x", "owner_y"),
        F.greatest("owner_x", "owner_y"),
        "n_shared",
        "similarity",
    )
    exact_matches = tiled_pairs(
        with_group_size(cohorts, "cohort").filter("group_size > 1"), "cohort", owner
    )
    return exact_matches.selectExpr(
        "a", "b", "n_groups AS n_shared", "1D AS similarity"
    ).union(matches)


def _generate_candidate_pairs(
    ranked: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    """Return set pairs (x, y) that share a signature and pass the size filter, with the smaller set as x."""
    size = F.col("group_size")
    # Minimum overlap required to match any set, and to match a set that is at least as large.
    min_overlap_any = F.greatest(_ceil_fraction(size, threshold), F.lit(min_shared))
    min_overlap_larger = F.greatest(
        _ceil_fraction(size, 2 * threshold / (1 + threshold)), F.lit(min_shared)
    )
    smaller = _generate_signatures(
        ranked, min_overlap_larger, _colour_count(size)
    ).toDF("x", "size_x", "first", "second")
    larger = _generate_signatures(
        ranked, min_overlap_any, _colour_count(min_overlap_any)
    ).toDF("y", "size_y", "first", "second")
    return (
        smaller.join(larger, ["first", "second"])
        .filter("size_x < size_y OR (size_x = size_y AND x < y)")
        .filter(F.col("size_x") >= _ceil_fraction(F.col("size_y"), threshold))
        .select("x", "y", "size_x", "size_y")
        .distinct()
    )


def _generate_signatures(
    ranked: DataFrame, overlap: Column, n_buckets: Column
) -> DataFrame:
    """Return the pairs of items in each set's prefix (its rarest items) that hash to the same bucket.

    If two sets share `overlap` items, the first c + 1 shared items are among the first size - overlap + c + 1
    items of each, and two of them must fall in the same one of c buckets. Bucketing keeps the number of pairs
    linear in the set size. Bucket counts are powers of two, so fewer buckets find every pair that more buckets find.
    """
    size = F.col("group_size")
    prefix = ranked.filter(F.col("position") <= size - overlap + _colour_count(size))
    bucket = F.pmod(F.xxhash64("item"), n_buckets).alias("colour")
    groups = prefix.groupBy("cohort", "group_size", bucket).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = groups.selectExpr("*", "posexplode(items) AS (i, first)")
    return exploded.selectExpr(
        "cohort", "group_size", "first", "explode(slice(items, i + 2, size(items)))"
    )


def _verify(
    candidates: DataFrame, ranked: DataFrame, threshold: Fraction, min_shared: int
) -> DataFrame:
    items = ranked.select("cohort", "item")
    shared_items = candidates.join(items.toDF("x", "item"), "x").join(
        items.toDF("y", "item"), ["y", "item"]
    )
    overlap_counts = shared_items.groupBy(candidates.columns).agg(
        F.count("*").alias("n_shared")
    )
    n_shared = F.col("n_shared")
    n_union = F.col("size_x") + F.col("size_y") - n_shared
    matches = overlap_counts.filter(
        (n_shared >= min_shared) & (n_shared >= _ceil_fraction(n_union, threshold))
    )
    return matches.withColumn("similarity", n_shared / n_union)


def _ceil_fraction(size: Column, fraction: Fraction) -> Column:
    """Return `size * fraction`, rounded up to an integer."""
    return F.ceil(size * fraction.numerator / fraction.denominator)


def _colour_count(size: Column) -> Column:
    n_bits = F.length(F.bin(F.floor(size / ITEMS_PER_COLOUR)))
    return F.pow(F.lit(2), n_bits - 1).cast("bigint")
