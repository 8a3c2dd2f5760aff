"""Ontology graph documents: one JSON object with the nodes and edges of a graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evidentia.functions.columns import short_id


def read_graph(spark: SparkSession, path: str, node: T.StructType, edge: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of all graphs in the document at ``path``. One task reads a document, as JSON can't be split."""
    schema = f"graphs array<struct<nodes: array<{node.simpleString()}>, edges: array<{edge.simpleString()}>>>"
    graphs = spark.read.schema(schema).options(multiLine=True, mode="FAILFAST").json(path).select(F.explode("graphs").alias("graph"))
    return graphs.select(F.inline("graph.nodes")), graphs.select(F.inline("graph.edges"))


def class_labels(nodes: DataFrame, prefix: str) -> DataFrame:
    """(id, label) of the labelled classes whose id holds ``prefix``, deprecated ones included; ids as ``PREFIX:number``."""
    chosen = nodes.where((F.col("type") == "CLASS") & F.col("id").contains(prefix) & F.col("lbl").isNotNull())
    return chosen.select(F.regexp_replace(short_id("id"), "^([^_]*)_", "$1:").alias("id"), F.col("lbl").alias("label"))
