"""Tokenization and token counting for text columns."""

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from foliograph.functions.values import coalesce_blank
from foliograph.llm.frames import utf8_values

# Standard pre-tokenization pattern for byte-level BPE, applied before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_WORD_CACHE_SIZE = 300_000
# Texts with a higher average word length (e.g. scripts without spaces) bypass the word cache, as hits are unlikely.
_LONG_WORD_BYTES = 40


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace using native Spark SQL. Returns 0 for null."""
    return F.regexp_count(coalesce_blank(text), F.lit(r"\S+")).cast("bigint")


def bpe_token_count(
    text: Column | str = "text", ranks_file: str | None = None
) -> Column:
    """Count byte-level BPE tokens. Returns 0 for null.

    `ranks_file` is a vocabulary in tiktoken format and defaults to `$TOKENIZER_DIR/byte_bpe_50k.tiktoken`.
    It is read on the driver and serialized with the tasks, so executors do not need the file.
    """
    ranks = _read_ranks(ranks_file)
    # The space before a word always starts a new token, so counts can be computed and cached per word.
    word_separator = re.compile(r" (?=\S)")

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _build_encoder(ranks)
        count_word_tokens = lru_cache(_WORD_CACHE_SIZE)(
            lambda word: len(encode(" " + word))
        )

        def count_text_tokens(content: bytes) -> int:
            first, *words = word_separator.split(content.decode(errors="replace"))
            if len(content) > _LONG_WORD_BYTES * len(words):
                return len(encode(" ".join([first, *words])))
            return len(encode(first)) + sum(map(count_word_tokens, words))

        for texts in batches:
            yield pa.array(map(count_text_tokens, utf8_values(texts)), pa.int64())

    return count(text)


def bpe_token_ids(text: Column | str = "text", ranks_file: str | None = None) -> Column:
    """Encode text as BPE token ids, using the same tokenization as `bpe_token_count`."""
    ranks = _read_ranks(ranks_file)

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _build_encoder(ranks)
        for texts in batches:
            ids = [
                np.array(encode(text.decode(errors="replace")), np.int32)
                for text in utf8_values(texts)
            ]
            yield pa.array(ids, pa.list_(pa.int32()))

    return tokenize(text)


def _read_ranks(ranks_file: str | None) -> dict[bytes, int]:
    path = Path(
        ranks_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def _build_encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    return tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary
