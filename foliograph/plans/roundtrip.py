"""A round-trip check that no graph data is lost across build, load, update and export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliograph.extract.keywords import KeywordCounter
from foliograph.graphson.load import load_dump
from foliograph.graphson.reader import read_dump
from foliograph.graphson.totals import read_vertex_totals
from foliograph.graphson.writer import DUMP_CODEC, export_graph, graph_lines
from foliograph.maintenance.delivery import merge_delivery
from foliograph.maintenance.numbering import store_graph
from foliograph.maintenance.upsert import get_latest_records
from foliograph.plans.archive_build import assemble_graph, published_natural_key
from foliograph.sources.article_xml import (
    parse_files,
    get_readable_records,
    unreadable_files,
)
from foliograph.sources.scratch import materialize
from foliograph.sources.store import Store


def run_round_trip(
    files: DataFrame, count_keywords: KeywordCounter, store: Store
) -> DataFrame:
    """Build GraphSON from the latest file per id triple, load it, merge the same files in, and export the result.

    The steps publish under `built`, `loaded`, `stored` and `exported`. Merge actions are recorded in `merge_report`;
    any change raises an error. Returns each exported vertex with its affiliations, edge count and total edge weight.
    """
    spark = store.spark
    steps = ["built", "loaded", "stored", "exported"]
    build_store, load_store, main_store, export_store = (
        Store(spark, f"{store.root}/{step}") for step in steps
    )
    parsed = materialize(parse_files(files, require_id=True))
    records = get_readable_records(parsed)
    assembled = assemble_graph(
        get_latest_records(records),
        unreadable_files(parsed),
        count_keywords,
        build_store,
    )
    lines = graph_lines(*assembled, built=True)
    load_dump(
        read_dump(spark, build_store.write_lines("graph", lines, codec=DUMP_CODEC)),
        load_store,
    )
    graph = store_graph(load_store, main_store)

    report = store.write(
        "merge_report", merge_delivery(graph, records, count_keywords, main_store)
    )
    if not report.filter("action != 'unchanged'").isEmpty():
        raise RuntimeError(
            f"Merging the same files changed the graph; see {store.location('merge_report')}"
        )

    affiliations = F.sort_array(
        F.flatten(F.collect_set(F.col("properties")["affiliations"]["value"]))
    )
    dump_path = export_graph(
        graph.updated_by(main_store), export_store, codec=DUMP_CODEC
    )
    return read_vertex_totals(
        spark, dump_path, published_natural_key(), affiliations.alias("affiliations")
    ).selectExpr(
        "label",
        "natural_key",
        "affiliations",
        "n_wrote + n_present_in AS n_edges",
        "priority_sum + count_sum AS weight_sum",
    )
