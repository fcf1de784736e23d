"""Tests for the dumps written when building from an archive. The test article is synthetic."""

from pathlib import Path

from foliograph.extract.keywords import make_shape_keyword_counter
from foliograph.plans.archive_build import build_from_archive
from foliograph.sources.archive import write_archive
from tests.support import make_article_xml, assert_rows_equal, at, make_df


def test_build_applies_compression_codec_to_all_dumps(spark, store, tmp_path):
    content = make_article_xml(
        "1", abstract="the cell cell", authors=[("Li", "Na", "Lab")]
    )
    write_archive(
        make_df(spark, "article_files", [(1, "a.nxml", content, at(0))]),
        str(tmp_path / "archive"),
    )
    count_keywords = make_shape_keyword_counter(
        make_df(spark, "stop_words", [("the",)])
    )
    result = build_from_archive(
        spark, str(tmp_path / "archive"), store.root, count_keywords, codec="gzip"
    )
    assert_rows_equal(
        result["label", "n_wrote", "count_sum"],
        [("article", 1, 2), ("author", 1, 0), ("keyword", 0, 2)],
    )
    for name in ("graphson_by_label", "graphson_merged", "graph"):
        assert {part.suffix for part in Path(store.location(name)).rglob("part-*")} == {
            ".gz"
        }
