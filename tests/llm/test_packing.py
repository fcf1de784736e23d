"""Tests for bin packing against brute force and token counts against the tokenizer, using synthetic documents."""

import base64
import os
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.sql import functions as F

from foliograph.llm import packing, queries
from foliograph.llm.packing import (
    pack_best_fit,
    pack_documents,
    pack_texts,
    token_sequences,
)
from foliograph.llm.tokens import SPLIT_PATTERN, bpe_token_count
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, stored

SIZED_DOCS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


@pytest.fixture(scope="module")
def tokenizer() -> tiktoken.Encoding:
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def validate_and_group_bins(
    chunks: list, lengths: dict[int, int], capacity: int
) -> dict[int, list]:
    """Group chunks by bin, asserting each token is packed once and no bin overflows or repeats a source or cluster."""
    bins = defaultdict(list)
    spans_by_doc = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        bins[chunk.bin_id].append(chunk)
        spans_by_doc[chunk.doc_id].append((chunk.token_start, chunk.n_tokens))
    expected_spans = {
        i: [(start, min(capacity, n - start)) for start in range(0, n, capacity)]
        for i, n in lengths.items()
    }
    assert {
        doc_id: sorted(spans) for doc_id, spans in spans_by_doc.items()
    } == expected_spans
    for bin_chunks in bins.values():
        *offsets, total = accumulate(
            (chunk.n_tokens for chunk in bin_chunks), initial=0
        )
        assert [
            chunk.bin_offset for chunk in bin_chunks
        ] == offsets and total <= capacity
        assert (
            len({chunk.source for chunk in bin_chunks})
            == len({chunk.cluster for chunk in bin_chunks})
            == len(bin_chunks)
        )
    return bins


def test_best_fit_assigns_each_item_to_fullest_compatible_bin():
    rng = Random(1)
    items = [
        (rng.randint(1, 20), rng.choice("aaabcdef"), rng.randrange(40))
        for _ in range(600)
    ]
    bins, expected = [], []
    for size, source, cluster in items:
        candidates = [
            (-sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate([*bins, []])
            if sum(item[0] for item in bin_items) + size <= 20
            and all(s != source and c != cluster for _, s, c in bin_items)
        ]
        negative_fill, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negative_fill))
    assert pack_best_fit(items, 20) == expected


def test_packing_skewed_sources_is_efficient_and_independent_of_partitioning(spark):
    rng = Random(2)
    sources = ["hot"] * 5 + list("abcdefghij")
    rows = [
        (i, rng.randint(1, 150), rng.choice(sources), rng.randrange(900))
        for i in range(3_000)
    ]
    packed = pack_documents(
        make_df(spark, SIZED_DOCS_SCHEMA, rows), capacity=100, pieces_per_shard=700
    )
    bins = validate_and_group_bins(
        packed.collect(), {row[0]: row[1] for row in rows}, 100
    )
    assert sum(row[1] for row in rows) > 0.96 * 100 * len(bins)
    assert_rows_equal(
        pack_documents(
            make_df(spark, SIZED_DOCS_SCHEMA, rows).repartition(5),
            100,
            pieces_per_shard=700,
        ),
        packed,
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 4, "a", 7),
        (1, 4, "a", 7),
        (None, 3, None, None),
        (2, 3, None, None),
        (3, 0),
        (4, None),
        (5, 20, "b"),
    ]
    packed = pack_documents(
        with_conflicting_columns(make_df(spark, SIZED_DOCS_SCHEMA, rows)), capacity=10
    )
    expected = [
        (0, 0, 5, 0, 0, 10),
        (1, 0, 5, 0, 10, 10),
        (2, 0, 1, 0, 0, 4),
        (3, 0, 1, 1, 0, 4),
        (2, 4, 2, 0, 0, 3),
    ]
    expected += [
        (2, 7, None, 0, 0, 3),
        (None, None, 3, 0, 0, 0),
        (None, None, 4, 0, 0, 0),
    ]
    assert_rows_equal(packed.drop("source", "cluster"), expected)
    assert pack_documents(make_df(spark, SIZED_DOCS_SCHEMA, [])).collect() == []


def test_disabling_source_separation_still_enforces_cluster_constraint(spark):
    rows = [(1, 3, "a", 7), (2, 2, "a", 8), (3, 1, "a", 7)]
    packed = pack_documents(
        make_df(spark, SIZED_DOCS_SCHEMA, rows), separate_sources=False
    )
    assert_rows_equal(packed.select("doc_id", "bin_id"), [(1, 0), (2, 0), (3, 1)])


def test_per_word_token_count_matches_full_text_encoding(spark, tokenizer):
    rng = Random(3)
    fragments = [
        " ",
        "  ",
        "\n",
        "\t",
        "\xa0",
        "\x1c",
        "it",
        "'s",
        "Élan",
        "42",
        "?!",
        "語",
        "<|endoftext|>",
    ]
    texts = [
        None,
        "",
        "語" * 5_000,
        "word " * 200_000,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    token_counts = documents(spark, list(enumerate(texts))).select(
        "doc_id", bpe_token_count()
    )
    assert_rows_equal(
        token_counts,
        [
            (i, len(tokenizer.encode_ordinary(text or "")))
            for i, text in enumerate(texts)
        ],
    )


def test_packed_sequences_round_trip_to_original_texts(spark, tokenizer):
    texts = [
        "A long text that has to be cut in two, or three.",
        "Short.",
        "Short.",
        "語",
        "Other words",
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    chunks = pack_texts(docs, capacity=6)
    sequences = {row.bin_id: row for row in token_sequences(docs, chunks).collect()}
    tokens = defaultdict(list)
    for chunk in chunks.filter("n_tokens > 0").orderBy("token_start").collect():
        sequence = sequences[chunk.bin_id]
        assert (
            sequence.doc_ids[sequence.offsets.index(chunk.bin_offset)] == chunk.doc_id
        )
        tokens[chunk.doc_id] += sequence.tokens[
            chunk.bin_offset : chunk.bin_offset + chunk.n_tokens
        ]
    assert [tokenizer.decode(tokens[doc_id]) or None for doc_id in range(6)] == texts


def test_document_tokens_are_preserved_on_hash_collision(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(
        packing, "_cluster", lambda: F.length("text").cast("bigint").alias("cluster")
    )
    rows = [(1, "one"), (2, "two"), (2, "two"), (None, "six")]
    docs = documents(spark, rows)
    sequences = token_sequences(docs, pack_texts(docs, capacity=6)).collect()
    assert_rows_equal(
        [
            (*sequence.doc_ids, tokenizer.decode(sequence.tokens))
            for sequence in sequences
        ],
        rows,
    )


def test_query_packs_every_token(spark, medium_dir, tokenizer):
    lengths = {
        doc["doc_id"]: len(tokenizer.encode_ordinary(doc["text"]))
        for doc in stored(medium_dir, "documents")
    }
    bins = validate_and_group_bins(
        queries.packed_documents(spark, medium_dir).collect(), lengths, 2_048
    )
    assert sum(lengths.values()) > 0.98 * 2_048 * len(bins)
