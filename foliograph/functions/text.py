"""Tokenization, search terms and rule-based part-of-speech (POS) tagging."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foliograph.functions.values import let, coalesce_blank

WORD = r"[\p{L}\p{N}]+"

# Maps word suffixes to POS tags, in match order.
SUFFIX_TAGS = {"ing": "VBG", "ed": "VBD", "ly": "RB"}

# Maps Penn Treebank tag prefixes to universal POS tags, in match order.
COARSE_TAGS = {
    "NNP": "PROPN",
    "NN": "NOUN",
    "VB": "VERB",
    "MD": "VERB",
    "JJ": "ADJ",
    "RB": "ADV",
    "CD": "NUM",
    "DT": "DET",
    "IN": "ADP",
    "CC": "CCONJ",
    "PRP": "PRON",
    "TO": "PART",
    "SYM": "SYM",
}


def tokens(text: Column | str, pattern: str = WORD) -> Column:
    """Split text into tokens (alphanumeric by default), preserving case. Null yields an empty array."""
    return F.regexp_extract_all(coalesce_blank(text), F.lit(pattern), 0)


def terms(text: Column | str) -> Column:
    """Return the lowercased tokens of a text. Tokenization comes first, since lowercasing can add combining marks."""
    return F.transform(tokens(text), lambda token: F.lower(token))


def shape_tag(token: Column) -> Column:
    """Infer a POS tag from word shape and suffix alone; see `learning.tagger` for context-aware tagging."""
    tag = F.when(token.rlike(r"\A[0-9]+\z"), "CD").when(token.rlike(r"\A\p{Lu}"), "NNP")
    for suffix, suffix_tag in SUFFIX_TAGS.items():
        tag = tag.when(token.endswith(suffix), suffix_tag)
    return tag.otherwise("NN")


def coarse_tag(tag: Column) -> Column:
    """Map a rule-based or predicted tag to its universal POS tag, or 'X' if there is none."""
    return F.coalesce(
        *[
            F.when(tag.startswith(prefix), coarse)
            for prefix, coarse in COARSE_TAGS.items()
        ],
        F.lit("X")
    )


def word_counts(words: Column) -> Column:
    """Return one (word, n) struct per distinct element of an array.

    The array is sorted and run-length encoded within the row, so counting the words of a document
    needs no shuffle.
    """

    def run_length_encode(sorted_words: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                sorted_words,
                lambda word, i: F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i),
            )
        )
        return let(
            run_ends,
            lambda ends: F.transform(
                ends,
                lambda end, i: F.struct(
                    F.get(sorted_words, end).alias("word"),
                    (end - F.coalesce(F.get(ends, i - 1), F.lit(-1))).alias("n"),
                ),
            ),
        )

    return let(F.sort_array(words), run_length_encode)
