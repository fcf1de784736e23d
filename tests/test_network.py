"""Compare co-author network queries with brute force, with teams expanded into edges or grouped as cohorts."""

from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from foliograph.network import queries, sql
from tests.support import assert_matches_sql, make_sql_query_params, write_table


@pytest.fixture(scope="module")
def teams_dir(spark, tmp_path_factory) -> str:
    """Write overlapping teams of varied sizes, a hub, a long path, a disconnected component and isolated authors."""
    rng = Random(5)
    teams = [
        rng.sample(range(start, start + 25), rng.choice([1, 2, 2, 3, 4, 6, 11]))
        for start in range(70)
    ]
    teams += [[3, author] for author in range(10, 90, 4)]
    teams += [[author, author + 1] for author in range(90, 108)] + [[120, 121, 122]]
    edges = [(author, article) for article, team in enumerate(teams) for author in team]
    output_dir = tmp_path_factory.mktemp("teams")
    write_table(
        output_dir / "author_vertices.parquet",
        "author_vertices",
        [(author, "Li") for author in range(125)],
    )
    write_table(
        output_dir / "wrote_edges.parquet",
        "wrote_edges",
        [(i, *edge) for i, edge in enumerate(edges)],
    )
    return str(output_dir)


@pytest.mark.parametrize(("query", "statement"), make_sql_query_params(queries, sql))
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert_matches_sql(query(spark, data_dir), data_dir, statement)
