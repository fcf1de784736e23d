"""Test helpers for building synthetic documents, inspecting query plans and running DuckDB queries."""

from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block bucket cell cluster component_id copy count digest epoch json keep_id kept key lines n_tokens page place "
    "position rank root row score shard signature weight"
).split()


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from tuples of leading column values."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each conflicting name not already in `df`, plus one with a dot in its name."""
    return df.select(
        "*",
        *[
            F.lit("x").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        ],
    )


def random_words(rng: Random, n_words: int) -> list[str]:
    """Generate random words with a low probability of duplicates."""
    return [f"w{rng.randrange(10**9)}" for _ in range(n_words)]


def run_document_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the documents table in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return pa.table(connection.sql(statement))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_jvm_only(df: DataFrame) -> None:
    """Assert that the plan runs entirely in the JVM, with no Python operators."""
    assert not any(
        marker in physical_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )
