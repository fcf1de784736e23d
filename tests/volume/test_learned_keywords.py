"""Tests for counting keywords with a trained part-of-speech tagger."""

from foliograph.learning.tagger import make_tagger_keyword_counter, train_tagger
from tests.support import assert_rows_equal, make_df


def test_counts_tagged_words_without_shuffling_by_keyword(spark, capsys):
    tokens = [{"token": "cells", "tag": "NNS"}, {"token": "grow", "tag": "VB"}]
    tagger = train_tagger(make_df(spark, "tagged_sentences", [(1, False, tokens)]))
    documents = make_df(
        spark,
        "id bigint, abstract string",
        [(1, "cells grow. cells grow"), (2, "the"), (3, None)],
    )
    counts = make_tagger_keyword_counter(
        tagger, make_df(spark, "stop_words", [("the",)])
    )(documents, "id")
    counts.explain()
    exchanges = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert exchanges and not any("keyword" in line for line in exchanges)
    assert_rows_equal(
        counts,
        [(1, "cells", "NNS", 2), (1, "grow", "VB", 2), (2, "", "", 0), (3, "", "", 0)],
    )
