"""Sheets read in parts, ordered rules, merged sources, homologues and knockout scores, on rows worked out by hand."""

import json
import os

import pytest
from pyspark.sql import functions as F

from evidentia.functions.text import publication_ids
from evidentia.operators.merge import merge_by_rank
from evidentia.operators.rules import write_passing
from evidentia.plans import cell_lines, gene_models, homology, targets
from evidentia.sources.graphs import class_labels, read_graph
from evidentia.session import work_path


def bag(rows):
    return sorted(map(tuple, rows.collect()), key=repr)


@pytest.fixture
def small_parts(spark):
    """Files are read in parts of 64 bytes."""
    keys = {"spark.sql.files.maxPartitionBytes": "64", "spark.sql.files.openCostInBytes": "0"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_rules_drop_in_order_and_report(spark):
    sheet = [("s1", "d", "f", "PRJ1"), ("s1", "d", "f", "PRJ1"), (None, None, "f", "PRJ"), ("s2", None, None, "x"), ("s2", None, "f", "x"), ("s3", "", "f", "prj"), ("s4", "d", "f", None)]
    rows = spark.createDataFrame(sheet, "studyId string, diseases string, dataFile string, projectId string").repartition(3)
    path = work_path(spark, "passing")
    report = write_passing(rows, cell_lines.study_rules("PRJ"), "studyId", path)
    assert [tuple(r) for r in report.orderBy("step").collect()] == [
        (1, "missing study id", 1, []),
        (2, "missing disease", 2, ["s2"]),
        (3, "missing data file", 0, []),
        (4, "invalid project", 2, ["s3", "s4"]),
    ]
    assert bag(spark.read.parquet(path)) == bag(rows.where("studyId = 's1'"))
    assert cell_lines.valid_studies(rows, "PRJ").count() == 1


def test_first_source_with_a_value_wins(spark):
    first = spark.createDataFrame([("a", "A1", None), ("b", None, 2)], "id string, name string, n int")
    second = spark.createDataFrame([("a", "A2", True), ("b", "B2", None), ("c", "C2", None), (None, "x", None)], "id string, name string, flag boolean")
    third = spark.createDataFrame([("a", 7), ("d", 8)], "id string, n int")
    got = merge_by_rank("id", {"one": first, "two": second, "three": third}, needed=("one", "two"))
    assert {r.id: (r.name, r.n, r.flag, r.fieldSources.name, r.fieldSources.n) for r in got.collect()} == {
        "a": ("A1", 7, True, "one", "three"),
        "b": ("B2", 2, None, "two", "one"),
        "c": ("C2", None, None, "two", None),
    }


def test_gene_index_names_the_winner(spark, small_base):
    index = targets.target_index(spark, small_base)
    genes = spark.read.parquet(f"{small_base}/gene_targets.parquet")
    models = gene_models.gene_models(spark, small_base).select("id", F.col("biotype").alias("_model"))
    assert index.count() == genes.select("id").union(models.select("id")).distinct().count()
    both = index.join(genes.select("id", F.col("biotype").alias("_table")), "id", "left").join(models.dropDuplicates(["id"]), "id", "left")
    assert both.where("not (biotype <=> coalesce(_table, _model))").count() == 0
    assert both.where("_table is null and _model is not null and fieldSources.biotype != 'gene models'").count() == 0
    assert index.where("safetyLiabilities is not null").count() > 0 and index.where("chemicalProbes is not null").count() > 0


def test_homologues_from_either_side(spark):
    pairs = [("h1", "9606", "m1", "10090", "o", 1.0), ("m2", "10090", "h1", "9606", "o", None), ("h1", "9606", "h2", "9606", "p", 3.0)]
    pairs += [pairs[0], ("m1", "10090", "m2", "10090", "o", 5.0), ("x", None, "h3", "9606", "o", 1.0), (None, "10090", "h3", "9606", "o", 1.0)]
    schema = "geneId string, speciesId string, homologyGeneId string, homologySpeciesId string, homologyType string, identity double"
    got = bag(homology.homologues(spark.createDataFrame(pairs, schema)))
    assert got == [("h1", "10090", "o", "m1", 1.0), ("h1", "10090", "o", "m2", None), ("h1", "9606", "p", "h2", 3.0)]


def test_graph_document(spark):
    path = work_path(spark, "graph")
    os.makedirs(path)
    nodes = [{"id": "http://x/SO_0_1", "lbl": "one", "type": "CLASS"}, {"id": "http://x/GO_2", "lbl": "two", "type": "CLASS"}, {"id": "http://x/SO_3", "type": "CLASS"}]
    nodes.append({"id": "http://x/SO_4", "lbl": "part", "type": "PROPERTY"})
    with open(f"{path}/graph.json", "w") as out:
        json.dump({"graphs": [{"nodes": nodes, "edges": [{"sub": "a", "obj": "b"}]}]}, out, indent=1)
    node, edge = (spark.createDataFrame([], s).schema for s in ("id string, lbl string, type string", "sub string, obj string"))
    terms, edges = read_graph(spark, path, node, edge)
    assert terms.count() == 4 and bag(edges) == [("a", "b")]
    assert bag(class_labels(terms, "SO_")) == [("SO:0_1", "one")]


def test_essential_genes_need_a_measured_effect(spark):
    genes = spark.createDataFrame([("1", "A"), ("2", "A"), ("3", "B"), ("4", "C")], "id string, approvedSymbol string")
    listed = spark.createDataFrame([("A (7)",), ("A (8)",), ("B (9)",)], "gene string")
    cells = [("geneEffect", [("A (1)", 0.0), ("B (9)", None), ("C (2)", 1.0)]), ("expression", [("B (9)", 1.0)])]
    matrices = spark.createDataFrame(cells, "matrix string, values array<struct<gene: string, value: double>>")
    assert bag(cell_lines.mark_essential(genes, listed, matrices)) == [("1", "A", True), ("2", "A", True), ("3", "B", None), ("4", "C", None)]


def test_gene_names_take_the_gene_only(spark):
    document = {"genes": [{"id": "g", "name": "n", "transcripts": [{"id": "t", "name": "x"}]}, {"id": "h"}, {"name": "no id"}, {"id": "g", "name": "n"}]}
    rows = spark.createDataFrame([(json.dumps(document, indent=1),), (None,)], "content string")
    assert bag(gene_models.gene_names(rows)) == [("g", "n"), ("h", None)]


def test_every_paper_of_a_list(spark):
    texts = {"34482298, 11992046": ["34482298", "11992046"], "PMID: 1; 2 - report 3": ["1", "2"], "0, 123456789": [], "in 2019": []}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", publication_ids("t").alias("ids"))
    assert {r.t: r.ids for r in rows.collect()} == texts
