"""Tests for archives, directories, edge files, job outputs and scratch tables. Corrupt files are synthetic."""

from pathlib import Path

import pytest

from foliograph.sources import queries, sql, trees
from foliograph.sources.archive import read_archive, write_archive
from foliograph.sources.edge_files import load_edge_files, read_edge_files
from foliograph.sources.scratch import RollingTable, materialize
from foliograph.sources.tables import read_stop_words, read_table
from foliograph.sources.trees import read_folder, build_file_inventory
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    make_df,
    make_sql_query_params,
    write_files,
    write_table,
)


@pytest.mark.parametrize(("query", "statement"), make_sql_query_params(queries, sql))
def test_query_matches_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)


def test_loaded_edge_files_match_sql(spark, data_dir, store):
    edges = load_edge_files(read_table(spark, data_dir, "edge_files"), store)
    assert_matches_sql(
        edges.drop("file_name"),
        data_dir,
        f"WITH {sql.EXPORTED_EDGES} SELECT * FROM exported",
    )


def test_edge_file_is_fully_loaded_or_quarantined(spark, store, tmp_path):
    files = {
        "good.json": b'[\n {"sur_name": "Li", "pmid": 10.50, "priority": "2"},\n {"priority": 1.5}\n]',
        "cut.json": b'[{"sur_name": "Lost"}, {"sur',
        "lone.json": b'{"sur_name": "Lost"}',
        "empty.json": b"",
    }
    edges = load_edge_files(
        read_edge_files(spark, write_files(tmp_path / "in", files)), store
    )
    assert_rows_equal(
        edges.select("position", "sur_name", "pmid", "priority"),
        [(1, "Li", "10.50", 2), (2, "", "", None)],
    )
    quarantined_files = {
        Path(row.file_name).name
        for row in store.read("unreadable_edge_files").collect()
    }
    assert quarantined_files == {"cut.json", "lone.json", "empty.json"}


def test_archive_with_metadata_preserves_ids_and_delivery_timestamps(spark, tmp_path):
    files = [(-1, "a;1;2", b"\xff", at(1.5)), (2, "a;1;2", b"", at(0))]
    write_archive(
        make_df(spark, "article_files", files), str(tmp_path / "archive"), stamped=True
    )
    assert_rows_equal(read_archive(spark, str(tmp_path / "archive")), files)


def test_archive_without_metadata_has_unique_file_ids(spark, tmp_path):
    write_archive(
        make_df(spark, "article_files", [(1, "a", b"x"), (2, "a", b"y")]),
        str(tmp_path / "archive"),
    )
    assert (
        read_archive(spark, str(tmp_path / "archive"))
        .select("file_id")
        .distinct()
        .count()
        == 2
    )


def test_archive_scan_does_not_use_python_workers(spark, tmp_path):
    files = [
        (file_id, f"{'é' * (9 - file_id)}.nxml", b"x" * 1_000 * (9 - file_id), at(0))
        for file_id in range(10)
    ]
    write_archive(
        make_df(spark, "article_files", files).coalesce(1),
        str(tmp_path / "archive"),
        stamped=True,
    )
    archive_df = read_archive(spark, str(tmp_path / "archive"))
    assert "Python" not in archive_df._jdf.queryExecution().toRdd().toDebugString()
    assert_rows_equal(archive_df, files)


def test_read_folder_returns_each_match_once_including_hidden_and_special_names(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(trees, "_BYTES_PER_BATCH", 3)
    names = [
        "w/ok.nxml",
        "w/_a.nxml",
        "w/.b.nxml",
        "_incoming/.c/c.nxml",
        "x=1/é +%20:[]/b.nxml",
    ]
    files = {
        name: name.encode() for name in [*names, *[f"{i}.nxml" for i in range(30)]]
    } | {"w/empty.nxml": b""}
    root = write_files(tmp_path / "in é%", files | {"c.NXML": b"3"})
    matched_files = read_folder(spark, root, "*.nxml").select("file_path", "content")
    assert_rows_equal(
        matched_files, [(f"{root}/{name}", content) for name, content in files.items()]
    )
    assert read_folder(spark, root, "*.json").isEmpty()
    with pytest.raises(FileNotFoundError, match="absent"):
        read_folder(spark, f"{root}/absent")


def test_inventory_rolls_up_files_to_all_ancestor_directories(spark, tmp_path, store):
    files = {
        "top.txt": b"12",
        "w/_a.nxml": b"",
        "w/.j/b.nxml": b"123",
        "w/.j/c.NXML": b"1",
    }
    root = write_files(tmp_path / "in", files)
    (tmp_path / "in" / "nothing").mkdir()
    expected = [("", 0, 4, 2, 1, 6), ("w/", 1, 3, 2, 1, 4), ("w/.j/", 2, 2, 1, 0, 4)]
    assert_rows_equal(build_file_inventory(spark, root, store), expected)
    assert store.read("file_listing").count() == 4


def test_partially_written_version_is_ignored_and_never_reused(spark, store):
    store.write("numbers", spark.range(1))
    write_files(Path(store.next_location("numbers")), {"part-0.parquet": b"torn"})
    assert_rows_equal(store.read("numbers"), [(0,)])
    store.write("numbers", store.read("numbers").selectExpr("id + 1 AS id"))
    assert store.location("numbers").endswith("v00003")
    assert_rows_equal(store.read("numbers"), [(1,)])


def test_reading_unpublished_table_raises_error_with_table_name(store):
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.read("numbers")


def test_published_version_takes_precedence_over_source_table(spark, store):
    write_table(Path(store.root) / "stop_words.parquet", "stop_words", [("old",)])
    assert_rows_equal(read_table(spark, store.root, "stop_words"), [("old",)])
    store.write("stop_words", make_df(spark, "stop_words", [("new",)]))
    assert_rows_equal(read_table(spark, store.root, "stop_words"), [("new",)])


def test_stop_words_load_from_file_or_spark_defaults(spark, tmp_path):
    assert_rows_equal(
        read_stop_words(spark, write_files(tmp_path, {"words.txt": b"Der \ndie\n"})),
        [("der",), ("die",)],
    )
    assert read_stop_words(spark).filter("word = 'the'").count() == 1


def test_scratch_tables_are_written_to_shared_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_rolling_table_deletes_previous_state(spark):
    state = RollingTable()
    initial_df = state.advance(spark.range(1))
    initial_file = Path(initial_df.inputFiles()[0].removeprefix("file://"))
    assert initial_file.exists()
    assert_rows_equal(state.advance(initial_df.selectExpr("id + 1 AS id")), [(1,)])
    assert not initial_file.exists()


def test_extend_appends_in_place_only_to_unmodified_latest_version(spark, store):
    initial_df = store.extend("numbers", spark.range(2), spark.range(2, 3))
    appended_df = store.extend(
        "numbers", initial_df, spark.range(3, 4).selectExpr("int(id) AS id")
    )
    assert store.location("numbers").endswith("v00001")
    assert_rows_equal(appended_df, spark.range(4))
    rewritten_df = store.extend("numbers", initial_df, spark.range(3, 5))
    assert_rows_equal(rewritten_df, spark.range(5))
    assert_rows_equal(
        store.extend("numbers", rewritten_df.filter("id > 0"), spark.range(5, 6)),
        spark.range(1, 6),
    )
    assert store.location("numbers").endswith("v00003")
