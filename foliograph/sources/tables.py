"""Read the Parquet tables in a data folder, including the five that make up the stored graph."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache, partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.functions.values import any_non_empty, strict_year
from foliograph.operators.parallel import ensure_parallelism
from foliograph.schema import (
    ARTICLE,
    AUTHOR,
    AUTHOR_KEY,
    AUTHOR_NAME,
    FURTHER_AFFILIATIONS,
    KEYWORD,
    PRESENT_IN,
    TABLE_SCHEMAS,
    WROTE,
    EdgeKind,
    VertexKind,
)
from foliograph.session import SPLIT_SKEWED_JOINS, set_default_conf
from foliograph.sources.folders import exists
from foliograph.sources.store import Store


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table's latest published version, falling back to `<name>.parquet`."""
    store = Store(spark, data_dir)
    return store.location(name) if store.has(name) else f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Enables skew join optimization for the session unless already set."""
    set_default_conf(spark, SPLIT_SKEWED_JOINS, "true")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        table_location(spark, data_dir, name)
    )


def read_table_parallel(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, partitioning it across all cores even if it is small."""
    return ensure_parallelism(read_table(spark, data_dir, name))


def read_stop_words(spark: SparkSession, location: str = "") -> DataFrame:
    """Read stop words from a text file, one per line, or use Spark's English list if no location is given."""
    if location:
        return spark.read.text(location).selectExpr("lower(trim(value)) AS word")
    words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame(
        [(word,) for word in words], TABLE_SCHEMAS["stop_words"]
    )


class Graph:
    """The lazily loaded vertex and edge tables of a graph.

    No constraints are enforced: a natural key may map to multiple IDs, edges may be duplicated,
    and an edge may reference a missing vertex.
    """

    def __init__(
        self,
        load_table: Callable[[str], DataFrame],
        has_optional: Callable[[str], bool] = lambda _: False,
    ):
        self._open_table = cache(load_table)
        self._has_optional = cache(has_optional)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Graph:
        """Create a graph from DataFrames keyed by table name."""
        return cls(tables.__getitem__, tables.__contains__)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Graph:
        """Read the graph from a data folder."""
        get_location = partial(table_location, spark, data_dir)
        return cls(
            partial(read_table, spark, data_dir),
            lambda name: exists(spark, get_location(name)),
        )

    def updated_by(self, store: Store) -> Graph:
        """Return a graph in which tables published to `store` by maintenance jobs override this graph's tables."""
        return Graph(
            lambda name: (
                store.read(name) if store.has(name) else self._open_table(name)
            ),
            lambda name: store.has(name) or self._has_optional(name),
        )

    def table(self, kind: VertexKind | EdgeKind) -> DataFrame:
        return self._open_table(kind.table)

    @property
    def articles(self) -> DataFrame:
        return self.table(ARTICLE)

    @property
    def authors(self) -> DataFrame:
        return self.table(AUTHOR)

    @property
    def keywords(self) -> DataFrame:
        return self.table(KEYWORD)

    @property
    def wrote(self) -> DataFrame:
        return self.table(WROTE)

    @property
    def present_in(self) -> DataFrame:
        return self.table(PRESENT_IN)

    @property
    def further_affiliations(self) -> DataFrame | None:
        """The authors' secondary affiliations, or None if each vertex is a single (name, affiliation) pair."""
        return (
            self._open_table(FURTHER_AFFILIATIONS)
            if self._has_optional(FURTHER_AFFILIATIONS)
            else None
        )

    def author_keys(self) -> DataFrame:
        """Return (author_id, sur_name, first_name, affiliation) for every affiliation of each author."""
        primary = self.authors.select(AUTHOR.id, *AUTHOR_KEY)
        return (
            primary
            if self.further_affiliations is None
            else primary.unionByName(self.further_affiliations)
        )

    def named_authors(self) -> DataFrame:
        """Return the authors, excluding unnamed placeholders."""
        return self.authors.filter(any_non_empty(AUTHOR_NAME))

    def real_keywords(self) -> DataFrame:
        """Return the keywords, excluding blank placeholders."""
        return self.keywords.filter(F.col("keyword") != "")

    def article_years(self) -> DataFrame:
        """Return (article_id, year) for each article. The year is null unless it is exactly four digits."""
        return self.articles.select(
            "article_id", strict_year(F.col("publication_year")).alias("year")
        )

    def authorships(self) -> DataFrame:
        """Return distinct (article_id, author_id) pairs for named authors, even if the article vertex is missing."""
        pairs = self.wrote.select("article_id", "author_id").distinct()
        return pairs.join(self.named_authors(), "author_id", "left_semi")

    def keyword_uses(self) -> DataFrame:
        """Return the maximum term_count per (article_id, keyword_id) for non-blank keywords."""
        grouped = self.present_in.groupBy("article_id", "keyword_id")
        term_counts = grouped.agg(F.max("term_count").alias("term_count"))
        return term_counts.join(self.real_keywords(), "keyword_id", "left_semi")

    def with_stored_ends(self, edges: DataFrame, kind: EdgeKind) -> DataFrame:
        """Drop dangling edges, keeping those whose source and article vertices both exist."""
        edges_with_source = edges.join(
            self.table(kind.source), kind.source.id, "left_semi"
        )
        return edges_with_source.join(self.articles, ARTICLE.id, "left_semi")
