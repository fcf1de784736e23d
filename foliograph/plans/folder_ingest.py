"""Build an authorship graph from a directory tree of article XML, disambiguating authors by affiliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliograph.extract.authors import explode_authors
from foliograph.extract.ids import with_edge_id
from foliograph.functions.keys import stable_id
from foliograph.schema import ARTICLE, AUTHOR, AUTHOR_KEY, ID_TRIPLE, WROTE, VertexKind
from foliograph.sources.article_xml import (
    parse_files,
    get_readable_records,
    unreadable_files,
)
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store
from foliograph.sources.trees import read_folder


def ingest_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Load every `.nxml` file under `input_dir` into article and author vertices and `wrote` edges.

    Articles are keyed by id triple, and authors by surname, first given name and affiliation. In addition to
    the three graph tables, this publishes the key-to-vertex-id mappings `article_ids` and `author_ids`, and
    `unreadable_files`. Returns the stored edges with the natural keys of both endpoints.
    """
    parsed = materialize(parse_files(read_folder(spark, input_dir, "*.nxml")))
    records = get_readable_records(parsed)
    authors = explode_authors(records, *ID_TRIPLE).withColumn(
        "first_name", F.col("first_given")
    )

    article_id = _vertex_id(ARTICLE)
    author_id = _vertex_id(AUTHOR)
    store = Store(spark, output_dir)
    tables = store.write_all(
        {
            "unreadable_files": unreadable_files(parsed),
            "article_ids": records.select(ID_TRIPLE).distinct().select("*", article_id),
            "author_ids": authors.select(AUTHOR_KEY).distinct().select("*", author_id),
            WROTE.table: with_edge_id(
                authors.select(author_id, article_id, "priority").distinct(), WROTE
            ),
        }
    )
    store.write_all(
        {
            kind.table: _vertices(tables[f"{kind.label}_ids"], kind)
            for kind in (ARTICLE, AUTHOR)
        }
    )

    resolved_edges = (
        tables[WROTE.table]
        .join(tables["article_ids"], ARTICLE.id)
        .join(tables["author_ids"], AUTHOR.id)
    )
    return resolved_edges.select(
        *ID_TRIPLE, *AUTHOR_KEY, "priority", AUTHOR.id, ARTICLE.id
    )


def _vertex_id(kind: VertexKind) -> Column:
    return F.concat(F.lit(kind.prefix), stable_id(*kind.key)).alias(kind.id)


def _vertices(id_map: DataFrame, kind: VertexKind) -> DataFrame:
    return id_map.select(
        kind.id, F.lit(kind.label).alias("label"), *id_map.drop(kind.id).columns
    )
