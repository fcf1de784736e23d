"""Edge-case tests for column expressions. The malformed JSON is synthetic."""

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from foliograph.functions.keys import in_hash_sample, stable_id
from foliograph.functions.strict_json import parse_json
from foliograph.functions.text import shape_tag, terms, tokens, word_counts
from foliograph.functions.values import strict_int, strict_year
from tests.support import assert_rows_equal, make_df


def assert_expression_results(spark, expression: Column, expected: dict) -> None:
    """Assert that an expression on the `text` column maps each key of `expected` to its value."""
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    assert_rows_equal(input_df.withColumn("result", expression), list(expected.items()))


def test_tokens_are_alphanumeric_sequences(spark):
    expected = {
        None: [],
        " -- ": [],
        "a_b β2 50% 细胞": ["a", "b", "β2", "50", "细胞"],
        "éte": ["e", "te"],
    }
    assert_expression_results(spark, tokens("text"), expected)


def test_terms_are_not_split_when_lowercasing_adds_combining_mark(spark):
    assert_expression_results(spark, terms("text"), {"İz CELL": ["i̇z", "cell"]})


def test_word_counts_are_computed_per_row(spark):
    assert_expression_results(
        spark,
        word_counts(tokens("text")),
        {"": [], "b a b B b": [("B", 1), ("a", 1), ("b", 3)]},
    )


def test_shape_tag_uses_first_matching_pattern(spark):
    expected = {
        "42": "CD",
        "٤٢": "NN",
        "Éing": "NNP",
        "ing": "VBG",
        "2ed": "VBD",
        "only": "RB",
        "foldING": "NN",
    }
    assert_expression_results(spark, shape_tag(F.col("text")), expected)


def test_strict_int_accepts_only_plain_ascii_integers(spark):
    expected = {"007": 7, "-2147483648": -(2**31)} | dict.fromkeys(
        ["2147483648", "+1", " 1", "1\n", "1.0", "٤", ""]
    )
    assert_expression_results(spark, strict_int(F.col("text")), expected)


def test_strict_year_requires_exactly_four_digits(spark):
    expected = {"2019": 2019, "0000": 0} | dict.fromkeys(
        ["2019a", "2019\n", "-201", "n.d.", None]
    )
    assert_expression_results(spark, strict_year(F.col("text")), expected)


def test_parse_json_requires_single_well_formed_object(spark):
    valid_cases = {
        ' {"a": "x", "b": [1]} ': ("x",),
        '{"a": 1.50}': ("1.50",),
        '{"b": ": 1.5", "a": 2e3}': ("2e3",),
    }
    invalid_inputs = [
        '{"a": "x"} y',
        '{"a": "x"}, {"a": "y"}',
        '{"a": "x"}]}',
        '[{"a": "x"}]',
        "{'a': 'x'}",
        '{"a": ',
        "",
        None,
    ]
    assert_expression_results(
        spark,
        parse_json(F.col("text"), "struct<a string>"),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_stable_id_avoids_collisions_between_composite_keys(spark):
    keys = [
        ("ab", "c"),
        ("a", "bc"),
        ("a\x1fb", "c"),
        ("a", "b\x1fc"),
        ("", None),
        (None, ""),
        ("", ""),
        ('","', ""),
    ]
    assert make_df(spark, "x string, y string", keys).select(
        stable_id("x", "y")
    ).distinct().count() == len(keys)


def test_hash_sample_rejects_out_of_range_fraction():
    with pytest.raises(ValueError, match="between 0 and 1"):
        in_hash_sample("file_path", 1.5, seed=1)
