"""Tests for the size of exported GraphSON dumps."""

import gzip
from pathlib import Path
from urllib.parse import urlparse

from foliograph.graphson.queries import graphson_export
from tests import plain


def test_export_is_compressed_and_readable_without_spark(spark, odd_dir):
    compressed_parts = [
        Path(urlparse(file).path).read_bytes()
        for file in graphson_export(spark, odd_dir).inputFiles()
    ]
    decompressed = b"".join(map(gzip.decompress, compressed_parts))
    assert sum(map(len, compressed_parts)) < len(decompressed) / 4
    plain.assert_edges_listed_at_both_endpoints(decompressed.decode().split("\n")[:-1])
