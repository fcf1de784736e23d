"""Extract authors and wrote edges from the author lists of parsed articles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliograph.functions.values import coalesce_blank, coalesce_empty_array
from foliograph.schema import AUTHOR_KEY, AUTHOR_NAME


def resolved_authors(placeholder: bool = False) -> Column:
    """Parse `author_list` into a non-null array of (priority, sur_name, first_name, first_given, affiliation).

    Each input entry is [surname, given names..., affiliation key]. The key is looked up in the record's own
    `affiliation_list`, so no join is needed. With `placeholder`, a record without authors gets one
    entry with a blank name, so that its article still has a wrote edge.
    """

    def resolve_author(entry: Column, index: Column) -> Column:
        given_names = F.slice(entry, 2, F.greatest(F.size(entry) - 2, F.lit(0)))
        all_given_non_null = F.forall(given_names, lambda name: name.isNotNull())
        affiliation_key = F.try_element_at(entry, F.lit(-1))
        matches = F.filter(
            "affiliation_list", lambda pair: F.get(pair, 0) == affiliation_key
        )
        return F.struct(
            (index + 1).alias("priority"),
            coalesce_blank(F.get(entry, 0)).alias("sur_name"),
            coalesce_blank(
                F.when(all_given_non_null, F.concat_ws(" ", given_names))
            ).alias("first_name"),
            coalesce_blank(F.get(given_names, 0)).alias("first_given"),
            coalesce_blank(F.get(F.get(matches, 0), 1)).alias("affiliation"),
        )

    entries = coalesce_empty_array("author_list")
    if placeholder:
        entries = F.when(F.size(entries) > 0, entries).otherwise(F.array(F.array()))
    return F.transform(entries, resolve_author)


def explode_authors(
    records: DataFrame, *keep_cols: str, placeholder: bool = False
) -> DataFrame:
    """Return one row per author entry, retaining the record columns in `keep_cols`."""
    return records.select(*keep_cols, F.inline(resolved_authors(placeholder)))


def explode_authors_with_first_mention(
    records: DataFrame, *keep_cols: str, placeholder: bool = False
) -> DataFrame:
    """Like `explode_authors`, with an `is_first_mention` flag that is true once per record and name.

    Counting the flags gives the records per name without a distinct aggregation, which streaming does not support.
    """
    sortable_entries = F.transform(
        resolved_authors(placeholder),
        lambda entry: F.struct(
            *[
                entry[name].alias(name)
                for name in [*AUTHOR_NAME, "priority", "affiliation"]
            ]
        ),
    )

    def flag_first_mention(entry: Column, index: Column) -> Column:
        previous = F.get("_entries", index - 1)
        is_duplicate = entry.sur_name.eqNullSafe(
            previous.sur_name
        ) & entry.first_name.eqNullSafe(previous.first_name)
        return entry.withField("is_first_mention", ~is_duplicate)

    sorted_entries = records.select(
        *keep_cols, F.sort_array(sortable_entries).alias("_entries")
    )
    return sorted_entries.select(
        *keep_cols, F.inline(F.transform("_entries", flag_first_mention))
    )


def authors_by_name(records: DataFrame) -> DataFrame:
    """Return one row per author name, with its sorted distinct affiliations and the entry count for each."""
    per_affiliation = (
        explode_authors_with_first_mention(records, placeholder=True)
        .groupBy(AUTHOR_KEY)
        .agg(F.count("*").alias("n"), F.count_if("is_first_mention").alias("n_records"))
    )
    authors = per_affiliation.groupBy(AUTHOR_NAME).agg(
        F.sum("n").alias("n_entries"),
        F.sum("n_records").alias("n_records"),
        F.sort_array(F.collect_list(F.struct("affiliation", "n"))).alias("counted"),
    )
    return authors.withColumns(
        {
            "affiliations": F.col("counted.affiliation"),
            "affiliation_counts": F.col("counted.n"),
        }
    ).drop("counted")
