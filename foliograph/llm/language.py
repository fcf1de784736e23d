"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from sample text. A text compresses best with the
dictionary that shares its vocabulary, so it is classified as that dictionary's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.llm.frames import utf8_values
from foliograph.operators.ranking import top_k
from foliograph.sources.scratch import materialize

UNDETERMINED = "und"

# Compress in chunks; otherwise a long text would soon back-reference only itself instead of the dictionary.
PIECE_BYTES = 2048
# Header overhead per compressed chunk, which carries no language signal.
_FRAME_BYTES = 9
# Sample this many times more texts than a dictionary needs, since some will be duplicates.
_OVERSAMPLING = 10

_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS))


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content dictionary per language, ordered from most to least frequent language."""

    dictionaries: dict[str, bytes]
    level: int = 5

    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        """Create a compressor for each language."""
        return {
            language: zstandard.ZstdCompressor(
                self.level,
                zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT),
            )
            for language, content in self.dictionaries.items()
        }


def train_language_model(
    labelled_docs: DataFrame,
    passages_per_language: int = 400,
    passage_chars: int = 300,
    max_languages: int = 500,
) -> LanguageModel:
    """Build a compression dictionary for each language from (text, lang) rows.

    Each dictionary is a bounded sample of `passages_per_language` passages of `passage_chars` characters. A text's
    hash determines both whether it is sampled and where its passage starts. Rows with a null lang or no letters add
    no passages, duplicate texts count once, and other columns are ignored. Raises ValueError if there are more than
    `max_languages` languages.
    """
    counts = labelled_docs.filter(F.col("lang").isNotNull()).groupBy("lang").count()
    counts = materialize(
        counts.orderBy(F.desc("count"), "lang").limit(max_languages + 1)
    )
    passages_by_lang = {
        row.lang: [] for row in counts.orderBy(F.desc("count"), "lang").collect()
    }
    if len(passages_by_lang) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")

    text_hash = F.xxhash64("text")
    is_sampled = (
        text_hash / 2.0**64 + 0.5
        <= _OVERSAMPLING * passages_per_language / F.col("count")
    )
    sampled = (
        labelled_docs.select("lang", "text")
        .join(F.broadcast(counts), "lang")
        .filter(is_sampled)
    )
    start = (
        F.pmod(text_hash, F.greatest(F.length("text") - passage_chars + 1, F.lit(1)))
        + 1
    )
    passage = F.substring("text", start, passage_chars).alias("passage")
    passages = (
        sampled.filter(F.col("text").rlike(r"\p{L}"))
        .select("lang", text_hash.alias("draw"), passage)
        .distinct()
    )
    for row in sorted(
        top_k(passages, ["lang"], ["draw", "passage"], passages_per_language).collect()
    ):
        passages_by_lang[row.lang].append(_normalize_text(row.passage))
    return LanguageModel(
        {
            language: b"".join(parts)
            for language, parts in passages_by_lang.items()
            if parts
        }
    )


def detect_language(
    model: LanguageModel, text: Column | str = "text", min_margin: float = 0.02
) -> Column:
    """Detect the language of the full text and return a (language, closest, margin) struct.

    `closest` is the language that compresses the text best, with ties going to the more frequent language. `margin`,
    from 0 to 1, is the fraction of bytes saved relative to the runner-up, or to the uncompressed text if there is no
    runner-up. `language` is `closest`, or 'und' if the margin is below `min_margin`. Both are 'und', with margin 0, if
    the text is null or has no letters, or if the model has no languages. Rows are processed independently.
    """
    arrow_type = pa.struct(
        [("language", pa.string()), ("closest", pa.string()), ("margin", pa.float64())]
    )

    @F.arrow_udf("language string, closest string, margin double")
    def detect(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = model.compressors()
        for texts in batches:
            predictions = (
                _closest_language(text.decode(errors="replace"), compressors)
                for text in utf8_values(texts)
            )
            results = [
                (best if margin >= min_margin else UNDETERMINED, best, margin)
                for best, margin in predictions
            ]
            yield pa.array(results, arrow_type)

    return detect(text)


def _closest_language(
    text: str, compressors: dict[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    if not compressors or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    normalized = _normalize_text(text)
    chunks = [
        normalized[start : start + PIECE_BYTES]
        for start in range(0, len(normalized), PIECE_BYTES)
    ]
    overhead = _FRAME_BYTES * len(chunks)
    sizes = {
        lang: sum(map(len, map(compressor.compress, chunks))) - overhead
        for lang, compressor in compressors.items()
    }
    best = min(sizes, key=sizes.get)
    best_size = sizes.pop(best)
    return best, max(0.0, 1 - best_size / min(sizes.values(), default=len(normalized)))


def _normalize_text(text: str) -> bytes:
    """Lowercase and encode the text, collapse runs of ASCII non-letters to one space, and pad with a space each side."""
    return b" %b " % b" ".join(text.lower().encode().translate(_TO_SPACES).split())
