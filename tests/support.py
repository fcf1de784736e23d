"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path
from types import ModuleType

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliograph.catalog import public_functions
from foliograph.schema import (
    EDGE_KINDS,
    FURTHER_AFFILIATIONS,
    TABLE_SCHEMAS,
    VERTEX_KINDS,
)
from foliograph.sources.tables import Graph


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples of leading column values. Omitted columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=False))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from rows, where `schema` is a table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(TABLE_SCHEMAS.get(schema, schema), rows)
    )


def make_graph(spark: SparkSession, **tables: list) -> Graph:
    """Build a graph from the given rows. Unspecified vertex and edge tables are empty."""
    table_names = {kind.table for kind in [*VERTEX_KINDS, *EDGE_KINDS]} | tables.keys()
    return Graph.of(
        {name: make_df(spark, name, tables.get(name, [])) for name in table_names}
    )


def write_table(path: Path, table_name: str, rows: list) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[table_name], rows), path)


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read a table's rows from `data_dir` without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - {FURTHER_AFFILIATIONS}:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def to_sorted_tuples(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Return rows as sorted tuples, converting lists and structs to tuples and timestamps to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    rows = result.to_pylist() if isinstance(result, pa.Table) else result
    return sorted(
        map(_normalize_value, rows),
        key=lambda row: [repr(v) for v in row if not isinstance(v, float)],
    )


def assert_rows_equal(
    actual: DataFrame | list, expected: DataFrame | pa.Table | list
) -> None:
    """Assert that rows match in any order, including duplicates, with a relative tolerance of 1e-9 for floats."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that a DataFrame's column names and rows match the result of a DuckDB statement."""
    expected = run_sql(data_dir, statement)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, expected)


def make_sql_query_params(queries: ModuleType, sql: ModuleType) -> list:
    """Build (query, statement) pytest parameters for queries that have a SQL statement of the same name."""
    return [
        pytest.param(query, getattr(sql, name.upper()), id=name)
        for name, query in public_functions(queries).items()
        if hasattr(sql, name.upper())
    ]


def make_article_xml(
    pmid: str, title: str = "", abstract: str = "", authors: Sequence[tuple] = ()
) -> bytes:
    """Build synthetic article XML. Each author is a (surname, given name, affiliation) tuple."""
    contributors = "".join(
        f'<contrib contrib-type="author"><name><surname>{surname}</surname><given-names>{given_name}</given-names>'
        f'</name><xref ref-type="aff" rid="a{i}"/></contrib>'
        for i, (surname, given_name, _) in enumerate(authors)
    )
    affiliations = "".join(
        f'<aff id="a{i}">{affiliation}</aff>'
        for i, (_, _, affiliation) in enumerate(authors)
    )
    return (
        f'<article><front><article-meta><article-id pub-id-type="pmid">{pmid}</article-id>'
        f"<title-group><article-title>{title}</article-title></title-group>"
        f"<contrib-group>{contributors}</contrib-group>{affiliations}<abstract>{abstract}</abstract>"
        "</article-meta></front><body><p>Body</p></body></article>"
    ).encode()


def fail_first_task_attempts(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it has emitted all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is lost on purpose.")

    return df.mapInArrow(fail_first_attempt, df.schema)


def write_files(directory: Path, contents: dict[str, bytes]) -> str:
    """Write `contents`, keyed by relative path, under `directory` and return the directory path."""
    for relative_path, content in contents.items():
        (directory / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (directory / relative_path).write_bytes(content)
    return str(directory)


def read_text_lines(directory: str) -> list[str]:
    """Read the lines of all part files under `directory` without Spark."""
    part_files = sorted(Path(directory).rglob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_bytes().decode().split("\n")[:-1]
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return found == wanted


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime):
        return (
            value.astimezone(timezone.utc)
            if value.tzinfo
            else value.replace(tzinfo=timezone.utc)
        )
    return value
