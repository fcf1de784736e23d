"""Tests for article XML parsing. All documents, including the malformed ones, are synthetic."""

from foliograph.sources import queries
from foliograph.sources.article_xml import (
    TEXT_FIELDS,
    parse_files,
    parse_and_save_files,
)
from tests import plain
from tests.support import make_article_xml, assert_rows_equal, make_df

VALID_XML = make_article_xml("1", "Title")
DOCTYPE = b'<!DOCTYPE article SYSTEM "absent.dtd">'


def parse_and_collect_column(spark, contents, column: str) -> list:
    files_df = make_df(
        spark,
        "article_files",
        [(i, "a.nxml", content) for i, content in enumerate(contents)],
    )
    return [row[column] for row in parse_files(files_df).orderBy("file_id").collect()]


def test_fields_match_dom_parser(spark, data_dir):
    expected = [
        (file["file_id"], *[file[name] for name in TEXT_FIELDS], len(file["authors"]))
        for file in plain.get_readable_files(data_dir)
    ]
    assert_rows_equal(queries.xml_article_fields(spark, data_dir), expected)


def test_authors_match_dom_parser(spark, data_dir):
    expected = [
        (file["file_id"], priority, *author)
        for file in plain.get_readable_files(data_dir)
        for priority, author in enumerate(file["authors"], 1)
    ]
    assert_rows_equal(queries.xml_author_entries(spark, data_dir), expected)


def test_quarantine_lists_files_rejected_by_dom_parser(spark, data_dir):
    expected = [
        (
            file["file_id"],
            file["file_path"],
            len(file["content"] or b""),
            file["reason"],
        )
        for file in plain.parse_delivered_files(data_dir)
        if file["reason"]
    ]
    assert expected
    assert_rows_equal(queries.xml_quarantine(spark, data_dir), expected)


def test_preview_returns_first_files_by_path(spark, data_dir):
    files = sorted(
        plain.parse_delivered_files(data_dir),
        key=lambda file: (file["file_path"], file["file_id"]),
    )
    expected = [
        (
            position,
            file["file_id"],
            file["file_path"],
            not file["reason"],
            file.get("pmid"),
            file.get("full_title"),
        )
        for position, file in enumerate(files[:10], 1)
    ]
    assert_rows_equal(queries.archive_preview(spark, data_dir), expected)


def test_reports_rejection_reason_for_each_parse_error(spark):
    expected_reasons = {
        VALID_XML: None,
        b"\xef\xbb\xbf<?xml version='1.0'?>" + DOCTYPE + VALID_XML: None,
        b"<!-- &nbsp; </front> --><article/>": None,
        VALID_XML.replace(b"<p>", b'<p xlink:href="undeclared prefix">'): None,
        None: "empty",
        b"": "empty",
        VALID_XML.replace(b"Body", b"\xff"): "encoding",
        VALID_XML.decode().encode("utf-16-le"): "malformed",
        VALID_XML[:-1]: "malformed",
        VALID_XML + VALID_XML: "malformed",
        VALID_XML.replace(b"Body", b"a & b"): "malformed",
        VALID_XML.replace(b"</p>", b"</q>"): "malformed",
        DOCTYPE + VALID_XML.replace(b"Body", b"&nbsp;"): "malformed",
        b"Not found": "malformed",
        b"<html><front></front></html>": "not_article",
    }
    assert parse_and_collect_column(spark, expected_reasons, "reason") == list(
        expected_reasons.values()
    )


def test_strips_markup_and_preserves_text(spark):
    expected_texts = {
        "H<sub>2</sub>O <italic>in</italic> situ": "H2O in situ",
        "<sec><title>Aim</title><p>One</p></sec><p>Two</p>": "Aim One Two",
        "a &lt;b&gt; &#x3b2; <![CDATA[<i>&x;</i></front>]]><!-- note -->": "a <b> β <i>&x;</i></front>",
        " \n a \t\r\n b ": "a b ",
    }
    contents = [make_article_xml("1", abstract=abstract) for abstract in expected_texts]
    assert parse_and_collect_column(spark, contents, "abstract") == list(
        expected_texts.values()
    )


def test_external_entities_are_not_resolved(spark, tmp_path):
    (tmp_path / "outside.txt").write_text("outside")
    doctype = f'<!DOCTYPE article [<!ENTITY outside SYSTEM "{tmp_path.as_uri()}/outside.txt">]>'.encode()
    assert parse_and_collect_column(
        spark, [doctype + make_article_xml("1", "&outside;")], "reason"
    ) == ["malformed"]


def test_saves_articles_with_array_columns_and_unreadable_files_with_raw_bytes(
    spark, store
):
    files = [
        (1, "a", make_article_xml("7", authors=[("Li", "Na", "Lab")])),
        (2, "b", b"\xff\x00"),
    ]
    parse_and_save_files(make_df(spark, "article_files", files), store)
    articles_df = store.read("parsed_articles").select(
        "record_id", "author_list", "affiliation_list"
    )
    assert_rows_equal(articles_df, [(1, [["Li", "Na", "a0"]], [["a0", "Lab"]])])
    assert_rows_equal(
        store.read("unreadable_files"), [(2, "b", 2, "encoding", b"\xff\x00")]
    )
