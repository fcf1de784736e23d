"""Temperature-based sampling of sources under a token budget, implemented in Spark SQL.

Each source's weight is its token share raised to an exponent and then normalised. An exponent of 1 preserves the
original distribution, and 0 weights sources uniformly. Sources are never collected to the driver, so there is no limit
on their number.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliograph.llm.frames import broadcast_if_small, deduplicate_by_doc_id
from foliograph.llm.tokens import word_count
from foliograph.sources.scratch import materialize

# Each pass over the sources performs seven bisection steps at once by evaluating all 127 possible midpoints.
_STEPS_PER_PASS = 2**7
_N_PASSES = 3
# Prefix sums over a source's permuted blocks are split into 2**12 sections, so no single task sorts all the blocks.
_SECTION_BITS = 12
_ROUNDING_TOLERANCE = 1 + 1e-12


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a corpus.

    The token budget is `budget_share` times the corpus token count. The exponent is lowered from 1 until the normalised
    entropy of the weights reaches `target_entropy`, or the smallest source would exceed `max_epochs` epochs.
    """

    budget_share: float = 0.8
    target_entropy: float = 0.98
    max_epochs: float = 2.0
    block_tokens: int = 65_536
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.budget_share <= self.max_epochs or self.block_tokens < 1:
            raise ValueError(
                "budget_share must be above 0 and at most max_epochs, and block_tokens positive."
            )


def source_weights(source_totals: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Add exponent, weight and quota (in tokens) columns. Expects one row per source with positive `source_tokens`."""
    source_tokens = F.col("source_tokens")
    n_sources, total_tokens, min_tokens = source_totals.agg(
        F.count("*"), F.sum(source_tokens), F.min(source_tokens)
    ).first()
    exponent, norm = (
        _bisect_exponent(source_totals, mixture, n_sources, total_tokens, min_tokens)
        if n_sources > 1
        else (1.0, 1.0)
    )
    weight = F.pow(source_tokens / total_tokens, exponent) / norm
    quota = F.floor(weight * mixture.budget_share * total_tokens * _ROUNDING_TOLERANCE)
    return source_totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture = Mixture(), n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled copy: (doc_id, source, n_tokens, weight, exponent, epoch, token_offset, progress).

    Each source's documents are hashed into blocks of about `block_tokens` tokens. Every epoch reads the blocks in a new
    random order, and sampling stops before the first document that would exceed the source's quota. The budget is
    therefore never exceeded, and sample counts for documents of the same source differ by at most one. token_offset is
    the number of tokens read from the source before this copy. Sorting by (progress, source, token_offset) interleaves
    the blocks of all sources evenly.

    `n_tokens` defaults to the word count of the text. Documents with no tokens (e.g. null text) or with more tokens
    than their source's quota are never sampled. A null source is treated as a separate source. Null and duplicate ids
    are handled as in `deduplicate_by_doc_id`. Extra columns are ignored, and empty input produces empty output.
    """
    return _sample_documents(deduplicate_by_doc_id(docs), mixture, n_tokens)


def mixed_documents(
    docs: DataFrame, mixture: Mixture = Mixture(), n_tokens: Column | None = None
) -> DataFrame:
    """Return the documents sampled by `mix_sources` with all their columns, one row per sampled copy."""
    docs = deduplicate_by_doc_id(docs)
    sampled_ids = broadcast_if_small(
        materialize(_sample_documents(docs, mixture, n_tokens).select("doc_id"))
    )
    return docs.join(sampled_ids, docs["doc_id"] == sampled_ids["doc_id"]).drop(
        sampled_ids["doc_id"]
    )


def _bisect_exponent(
    source_totals: DataFrame,
    mixture: Mixture,
    n_sources: int,
    total_tokens: int,
    min_tokens: int,
) -> tuple[float, float]:
    """Return the lowest exponent within the entropy and epoch limits (1 if none is) and its normalisation constant.

    Bisection works because both entropy and epoch count decrease as the exponent increases.
    """
    log_share = F.log(F.col("source_tokens") / total_tokens)
    raw_weight = F.exp(F.col("exponent") * log_share)

    def is_within_limits(exponent: float, norm: float, weighted_log_sum: float) -> bool:
        entropy = (math.log(norm) - exponent * weighted_log_sum / norm) / math.log(
            n_sources
        )
        epochs = (
            mixture.budget_share * (min_tokens / total_tokens) ** (exponent - 1) / norm
        )
        return (
            entropy <= mixture.target_entropy * _ROUNDING_TOLERANCE
            and epochs <= mixture.max_epochs
        )

    low, high, high_norm = 0.0, 1.0, 1.0
    for _ in range(_N_PASSES):
        step = (high - low) / _STEPS_PER_PASS
        exponents = F.transform(
            F.sequence(F.lit(0), F.lit(_STEPS_PER_PASS - 1)), lambda i: low + i * step
        )
        candidates = source_totals.select(
            "source_tokens", F.explode(exponents).alias("exponent")
        )
        sums = (
            candidates.groupBy("exponent")
            .agg(F.sum(raw_weight), F.sum(raw_weight * log_share))
            .collect()
        )
        high, high_norm = min(
            (row[:2] for row in sums if is_within_limits(*row)),
            default=(high, high_norm),
        )
        if high == low:
            break
        low = high - step
    return high, high_norm


def _sample_documents(
    docs: DataFrame, mixture: Mixture, n_tokens: Column | None
) -> DataFrame:
    # Build a null-safe join key so that rows with a null source still match.
    source_key = F.coalesce(
        F.concat(F.lit("+"), F.col("source").cast("string")), F.lit("")
    ).alias("key")
    token_count = (
        (word_count() if n_tokens is None else n_tokens)
        .cast("bigint")
        .alias("n_tokens")
    )
    doc_sizes = materialize(
        docs.select("doc_id", "source", source_key, token_count)
    ).filter("n_tokens > 0")
    source_totals = materialize(
        doc_sizes.groupBy("key").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    weights = broadcast_if_small(source_weights(source_totals, mixture))

    doc_hash = F.xxhash64(F.lit(mixture.seed), "doc_id")
    n_blocks = F.ceil(F.col("source_tokens") / mixture.block_tokens)
    # Repartition by block; otherwise all of a source's blocks would stay in the task that joined that source.
    block_docs = (
        doc_sizes.join(weights, "key")
        .withColumn("block", F.pmod(doc_hash, n_blocks))
        .repartition("key", "block")
    )
    blocks = block_docs.groupBy("key", "block", "source_tokens", "quota").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    doc_offsets = block_docs.withColumn(
        "in_block",
        _exclusive_prefix_sum("n_tokens", ["key", "block"], [doc_hash, "doc_id"]),
    )
    copies = doc_offsets.join(_permuted_blocks(blocks, mixture.seed), ["key", "block"])
    offset = F.col("block_offset") + F.col("in_block")
    return copies.filter(offset + F.col("n_tokens") <= F.col("quota")).select(
        *["doc_id", "source", "n_tokens", "weight", "exponent", "epoch"],
        offset.alias("token_offset"),
        (F.col("block_offset") / F.col("quota")).alias("progress"),
    )


def _permuted_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Permute blocks per epoch and return (key, block, epoch, block_offset) for those that start within the quota."""
    last_epoch = F.floor(F.col("quota") / F.col("source_tokens")).cast("int")
    epoch_blocks = blocks.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
    )
    sort_key = F.xxhash64(F.lit(seed), "key", "epoch", "block")
    epoch_blocks = epoch_blocks.withColumns(
        {"turn": sort_key, "section": F.shiftright(sort_key, 64 - _SECTION_BITS)}
    )
    section_keys = ["key", "epoch", "section"]
    sections = epoch_blocks.groupBy(section_keys).agg(
        F.sum("block_tokens").alias("section_tokens")
    )
    sections = sections.select(
        *section_keys,
        _exclusive_prefix_sum("section_tokens", ["key", "epoch"], ["section"]).alias(
            "in_epoch"
        ),
    )
    offset_in_section = _exclusive_prefix_sum(
        "block_tokens", section_keys, ["turn", "block"]
    )
    offset = (
        F.col("epoch") * F.col("source_tokens") + F.col("in_epoch") + offset_in_section
    )
    within_quota = (
        epoch_blocks.join(sections, section_keys)
        .withColumn("block_offset", offset)
        .filter("block_offset < quota")
    )
    return within_quota.select("key", "block", "epoch", "block_offset")


def _exclusive_prefix_sum(
    value_col: str, groups: list[str], order: list[Column | str]
) -> Column:
    window = (
        Window.partitionBy(groups)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)
