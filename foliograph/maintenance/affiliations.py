"""Support for graphs where authors are identified by name and can have multiple affiliations.

Builds deduplicate authors by name. The stored author vertex holds one main affiliation, and `further_affiliations`
holds the rest, one per row. A graph without that table has one vertex per (name, affiliation) pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.operators.joins import join_aggregate, filter_aggregate_by_keys
from foliograph.schema import AUTHOR, AUTHOR_KEY, AUTHOR_NAME
from foliograph.sources.tables import Graph


def main_affiliation() -> Column:
    """Return an aggregate expression for the minimum affiliation, preferring non-empty values."""
    return F.coalesce(F.min(F.nullif("affiliation", F.lit(""))), F.min("affiliation"))


def match_by_name(graph: Graph, entries: DataFrame) -> DataFrame:
    """Map each distinct (sur_name, first_name, affiliation) in `entries` to its author's `main` affiliation.

    Matches a stored author on name and affiliation first, then on name alone. Unmatched names count as new authors.
    """
    keys = entries.select(AUTHOR_KEY).distinct()
    authors = graph.authors.fillna("", AUTHOR_KEY).withColumn(
        "author", F.struct(AUTHOR.id, "affiliation")
    )
    matched_keys = graph.author_keys().fillna("").join(keys, AUTHOR_KEY, "left_semi")
    exact_matches = matched_keys.join(authors.select(AUTHOR.id, "author"), AUTHOR.id)
    exact_matches = exact_matches.groupBy(AUTHOR_KEY).agg(
        F.min("author").alias("exact")
    )
    name_matches = filter_aggregate_by_keys(
        authors.groupBy(AUTHOR_NAME).agg(F.min("author").alias("named")),
        keys,
        AUTHOR_NAME,
    )
    fallbacks = (
        keys.groupBy(AUTHOR_NAME)
        .agg(main_affiliation().alias("new"))
        .join(name_matches, AUTHOR_NAME, "left")
    )
    return join_aggregate(
        keys.join(exact_matches, AUTHOR_KEY, "left"), fallbacks, AUTHOR_NAME
    ).select(
        *AUTHOR_KEY,
        F.coalesce("exact.affiliation", "named.affiliation", "new").alias("main")
    )


def with_further_affiliations(
    graph: Graph, matches: DataFrame, author_ids: DataFrame
) -> DataFrame:
    """Return `further_affiliations` plus the new ones in `matches`. `author_ids` maps main author keys to ids."""
    columns = [AUTHOR.id, *AUTHOR_KEY]
    new_keys = matches.filter("affiliation != main").join(
        graph.author_keys().fillna(""), AUTHOR_KEY, "left_anti"
    )
    new_affiliations = join_aggregate(
        new_keys,
        author_ids.withColumnRenamed("affiliation", "main"),
        [*AUTHOR_NAME, "main"],
    )
    return graph.further_affiliations.select(columns).union(
        new_affiliations.select(columns)
    )
