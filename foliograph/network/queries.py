"""Co-author network queries over the graph stored in a data folder. Placeholder authors create no links."""

from pyspark.sql import DataFrame, SparkSession

from foliograph.network import traversal, triangles
from foliograph.sources.tables import Graph
