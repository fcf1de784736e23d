"""Deterministic ids derived from natural keys.

An id that depends only on its key is stable across runs, clusters and deliveries. It can be computed
independently for both endpoints of an edge, so a build needs no join to resolve ids.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliograph.schema import VertexKind

KEY_SEPARATOR = "\x1f"
STABLE_ID_DIGITS = 32


def stable_id(*parts: Column | str) -> Column:
    """Hash the key parts to 32 hex digits. Lengths are included so ('ab', 'c') and ('a', 'bc') do not collide."""
    strings = [
        (F.col(part) if isinstance(part, str) else part).cast("string")
        for part in parts
    ]
    lengths = [F.coalesce(F.octet_length(string), F.lit(-1)) for string in strings]
    return F.substring(
        F.sha2(F.concat_ws(":", *lengths, *strings), 256), 1, STABLE_ID_DIGITS
    )


def vertex_id(kind: VertexKind) -> Column:
    """Prefix the id column of `kind` to form a vertex id that is unique across labels, such as 'art-17'."""
    return F.concat(F.lit(kind.prefix), F.col(kind.id).cast("string"))


def natural_key(*parts: Column | str) -> Column:
    """Concatenate the key parts into one readable string."""
    return F.concat_ws(KEY_SEPARATOR, *parts)


def in_hash_sample(key: Column | str, fraction: float, seed: int) -> Column:
    """Return whether the key is in a hash-based sample, independent of row order and partitioning."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") < fraction * 2**32
