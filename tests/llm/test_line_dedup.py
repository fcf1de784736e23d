"""Tests for boilerplate removal against a brute-force reference, using synthetic pages."""

from collections import Counter
from html import unescape
from random import Random
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from foliograph.llm import line_dedup, queries
from foliograph.llm.line_dedup import (
    decode_html_entities,
    drop_boilerplate_lines,
    extract_host,
    extract_visible_lines,
)
from foliograph.llm.tables import read_corpus_table
from tests.llm.support import assert_jvm_only, with_conflicting_columns
from tests.support import assert_rows_equal, make_df, to_sorted_tuples

PAGES_SCHEMA = "page_id bigint, host string, text string"


def brute_force_line_dedup(
    rows: list[tuple], max_ratio: float, min_pages: int = 3
) -> list[tuple]:
    pages_per_host = Counter(host or "" for _, host, _ in rows)
    pages_per_line = Counter()
    for _, host, text in rows:
        pages_per_line.update(
            {(host or "", line.strip(" \t\r")) for line in (text or "").split("\n")}
        )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if key[1] and n >= min_pages and n / pages_per_host[key[0]] > max_ratio
    }
    cleaned = []
    for page_id, host, text in rows:
        lines = text.split("\n") if text else []
        content_lines = [
            line
            for line in lines
            if (host or "", line.strip(" \t\r")) not in boilerplate
        ]
        cleaned.append(
            (
                page_id,
                host,
                text and "\n".join(content_lines),
                len(lines),
                len(lines) - len(content_lines),
            )
        )
    return cleaned


def test_query_drops_boilerplate_per_host(spark, medium_dir):
    pages = read_corpus_table(spark, medium_dir, "pages").select(
        "page_id", "url", extract_visible_lines("html")
    )
    expected = brute_force_line_dedup(
        [
            (page_id, urlsplit(url).hostname, text)
            for page_id, url, text in to_sorted_tuples(pages)
        ],
        0.01,
    )
    result = queries.pages_without_boilerplate(spark, medium_dir)
    assert 0 < sum(row[4] for row in expected) < 0.5 * sum(row[3] for row in expected)
    assert_jvm_only(result)
    assert_rows_equal(result, expected)


def test_line_frequency_is_computed_per_host(spark):
    rows = [
        (i, "big", f"own {i}" + "\nmenu" * (i < 4) + "\nat the limit" * (i < 3))
        for i in range(10)
    ]
    rows += [
        (i, "small", f"at the limit\r\n\nown {i}\n at the limit") for i in range(10, 13)
    ]
    rows += [(13, "alone", "menu\nmenu\nmenu")]
    texts = dict(
        to_sorted_tuples(
            drop_boilerplate_lines(make_df(spark, PAGES_SCHEMA, rows), 0.3).select(
                "page_id", "text"
            )
        )
    )
    assert [texts[i] for i in (0, 3, 10, 13)] == [
        "own 0\nat the limit",
        "own 3",
        "\nown 10",
        "menu\nmenu\nmenu",
    ]


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_matches_brute_force_on_random_and_edge_case_pages(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(line_dedup, "MAX_BROADCAST_ROWS", max_broadcast)
    rng = Random(1)
    lines = ["", " ", "a", " a", "A", *[f"line {i}" for i in range(12)]]
    hosts = ["hot"] * 4 + ["a", "b", "", None]
    rows = [
        (i, rng.choice(hosts), "\n".join(rng.choices(lines, k=rng.randrange(12))))
        for i in range(150)
    ]
    rows += [
        (None, None, None),
        (200, "hot", None),
        *[(201, "long", "\n".join(map(str, range(50_000))))] * 3,
    ]
    assert_rows_equal(
        drop_boilerplate_lines(make_df(spark, PAGES_SCHEMA, rows), 0.3),
        brute_force_line_dedup(rows, 0.3),
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    pages = with_conflicting_columns(
        make_df(
            spark, f"{PAGES_SCHEMA}, n_lines string", [(1, "a", "x\ny", "replaced")]
        )
    )
    [cleaned] = drop_boilerplate_lines(pages).collect()
    assert cleaned.asDict() == pages.first().asDict() | {"n_lines": 2, "n_dropped": 0}
    assert drop_boilerplate_lines(make_df(spark, PAGES_SCHEMA, [])).collect() == []


def test_extracts_hosts_and_visible_lines(spark):
    hosts = {
        "HTTPS://me@WWW.Example.org:80/a?b": "www.example.org",
        "//a.example#x": "a.example",
        "a b": "",
        None: "",
    }
    assert (
        dict(
            make_df(spark, "url string", [(url,) for url in hosts])
            .select("url", extract_host("url"))
            .collect()
        )
        == hosts
    )
    page = '<title>T</title><script>"<p>no"</script><!-- no --><ul><li><a>one</a></ul><P>t<b>w</b>o<br>1 < 2'
    assert (
        make_df(spark, "html string", [(page,)])
        .select(extract_visible_lines("html"))
        .first()[0]
        == "one\ntwo\n1 < 2"
    )


def test_html_entities_are_decoded_once(spark):
    texts = [
        "",
        "&",
        "a && b; &;",
        "&copy;&#169;&#xA9;&#X00a9;",
        "&amp;lt; &lt;p&gt;",
        "&#128512; &#x93;q&#148;",
    ]
    texts += ["&#0; &#xD800; &#999999999;", "&unknown; &#x; &150;", "x&NotEqualTilde;y"]
    df = make_df(spark, "text string", [(text,) for text in [*texts, None]])
    decoded = dict(df.select("text", decode_html_entities(F.col("text"))).collect())
    assert decoded == {text: unescape(text) for text in texts} | {None: None}


def test_lines_match_regardless_of_html_escaping(spark):
    rows = [
        (i, "a", f"<p>own {i}<p>{symbol} site")
        for i, symbol in enumerate(["©", "&copy;", "&#169;"])
    ]
    pages = make_df(spark, PAGES_SCHEMA, rows).withColumn(
        "text", extract_visible_lines("text")
    )
    assert_rows_equal(
        drop_boilerplate_lines(pages).select("text"), [(f"own {i}",) for i in range(3)]
    )
