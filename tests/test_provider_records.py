"""Provider results as evidence, on rows worked out by hand; deliveries that lose no rows."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from evidentia.plans import burden, curated, evidence, ontology, refresh, targets
from evidentia.sources.archives import adverse_event_reports


def test_no_gene_burden_rows_give_an_empty_table(spark):
    assert burden.bonferroni(spark.createDataFrame([], "g string, p double"), "g", "p").collect() == []


def test_documents_over_several_lines(spark):
    # a made-up report, written over several lines and as one
    report = {"results": [{"safetyreportid": "1"}]}
    rows = spark.createDataFrame([(json.dumps(report, indent=1),), (json.dumps(report),)], "line string")
    assert adverse_event_reports(rows, "struct<safetyreportid: string>").count() == 2
    with pytest.raises(Exception, match="MALFORMED|malformed|Malformed"):
        adverse_event_reports(spark.createDataFrame([('{"results": [',)], "line string"), "struct<safetyreportid: string>").collect()


def test_refresh_without_rows_removes_the_old_ones(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="refresh-"), "t")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "datasourceId string, n int")
    refresh.write_evidence_table(rows, path)
    left = refresh.refresh_provider(spark, path, rows.where("false"), "a")
    assert [(r.datasourceId, r.n) for r in left.collect()] == [("b", 2)]


def test_rows_of_unknown_providers_stay_flagged(spark, small_base):
    raw = spark.read.parquet(f"{small_base}/evidence_raw.parquet").limit(30)
    odd = raw.limit(2).withColumn("datasourceId", evidence.F.lit("new_source"))
    tables = [spark.read.parquet(f"{small_base}/{t}.parquet") for t in ("gene_targets", "disease_terms", "literature_index")]
    got = evidence.validate_all(raw.union(odd), *tables).where("datasourceId = 'new_source'")
    assert [r.qualityControls for r in got.collect()] == [[evidence.UNKNOWN_SOURCE]] * 2


def test_json_delivery_keeps_unknown_fields(spark, small_base):
    folder = tempfile.mkdtemp(prefix="delivery-")
    raw = spark.read.parquet(f"{small_base}/evidence_raw.parquet").where("datasourceId = 'clingen'").limit(20)
    raw.withColumn("note", evidence.F.lit("x")).write.json(f"{folder}/in")
    paths = evidence.run_validation(spark, f"{folder}/in", small_base, f"{folder}/out", "clingen", "json")
    both = spark.read.parquet(paths[0]).unionByName(spark.read.parquet(paths[1]), allowMissingColumns=True)
    assert both.count() == raw.count() and both.where("note = 'x'").count() == raw.count()


def test_losing_terms_leave_the_disease_index(spark, small_base):
    terms, edges = (spark.read.parquet(f"{small_base}/../sf0.01/{t}.parquet") for t in ("disease_terms", "disease_edges"))
    losers = {r.id for r in ontology.merge_duplicates(terms).where("not isWinner").collect()}
    kept, moved = ontology.without_duplicates(terms, edges)
    assert losers and kept.count() == terms.count()
    assert evidence.live_terms(kept).count() == evidence.live_terms(terms).count() - len(losers)
    index = ontology.index_from(kept, moved).select("id", F.explode("obsoleteTerms").alias("old"))
    found = {r.old for r in index.collect()}
    assert losers <= found
    live = {r.id for r in evidence.live_terms(terms).collect()}
    assert {r.id for r in evidence.replacements(terms).collect() if r.replacementId in live} <= found
    ends = {r.x.rsplit("/", 1)[-1] for r in moved.selectExpr("explode(array(sub, obj)) x").collect()}
    assert not ends & losers


def test_driver_genes_need_an_exact_role(spark, small_base):
    genes = spark.read.parquet(f"{small_base}/gene_targets.parquet").limit(3).drop("hallmarks").drop("id")
    roles = spark.createDataFrame(
        [("1", {"attributes": [("role in cancer", "TSG")]}), ("2", {"attributes": [("role in cancer", "an oncogene maybe")]}), ("3", None)],
        "id string, hallmarks struct<attributes: array<struct<attribute_name: string, description: string>>>",
    )
    got = targets.prioritisation_from(
        roles.crossJoin(genes.limit(1)),
        spark.read.parquet(f"{small_base}/drug_mechanisms.parquet"),
        spark.read.parquet(f"{small_base}/clinical_reports.parquet"),
    )
    assert {r.targetId: r.isCancerDriverGene for r in got.collect()} == {"1": -1.0, "2": None, "3": None}


def test_probes_of_human_genes(spark):
    probes = spark.createDataFrame(
        [
            ("1", "X", ["High-quality chemical probes", "Kinase set", "Tools"], 1, 0, "-", "C1"),
            ("2", "Y", [], 1, 1, "ctl", "C9"),
        ],
        "pdid string, compoundName string, compoundSets array<string>, experimentalProbe long, calculatedProbe long, controlName string, chemblId string",
    )
    targets = spark.createDataFrame(
        [
            ("1", "t", "P1", "A", "Homo sapiens", "binder;agonist", "7", "-", "-", "1.5"),
            ("1", "t", "P2", "B", "Mus musculus", "-", "-", "-", "-", "-"),
            ("2", "t", "P1", "A", "Homo sapiens", "-", "-", "-", "-", "-"),
            ("2", "t", None, "-", "Homo sapiens", "-", "-", "-", "-", "-"),
        ],
        "pdid string, target string, uniprotId string, geneName string, organism string, action string, "
        "probeLikenessScore string, probeMinerScore string, cellsScore string, organismsScore string",
    )
    sets = spark.createDataFrame([("Kinase set", "http://k"), ("Tools", "-")], "compoundSet string, sourceUrl string")
    molecules = spark.createDataFrame([("C1",)], "molecule_chembl_id string")
    got = {r.drugFromSourceId: r for r in curated.probes_by_target(probes, targets, sets, molecules).collect()}
    assert set(got) == {"1", "2"}
    x, y = got["1"], got["2"]
    assert (x.drugId, x.isHighQuality, x.control, x.origin, x.mechanismOfAction) == ("C1", True, None, ["experimental"], ["binder", "agonist"])
    assert [tuple(u) for u in x.urls] == [("Kinase set", "http://k"), ("Tools", None)]
    assert (x.probesDrugsScore, x.probeMinerScore, x.scoreInOrganisms) == (7.0, None, 1.5)
    assert (y.drugId, y.isHighQuality, y.control, y.urls, y.mechanismOfAction) == (None, False, "ctl", None, None)


def test_annotation_features(spark):
    schema = (
        "id string, subcellularLocations array<struct<location: string, source: string>>, lofRank bigint, "
        "homologues array<struct<speciesId: string, homologyType: string, queryPercentageIdentity: double>>, "
        "enablingPackage string, tissueSpecificity string, tissueDistribution string"
    )
    rows = [
        ("A", [("Cytosol", "HPA_main"), ("Cell membrane", "uniprot")], 0, [("9606", "other_paralog", 80.0), ("9606", "other_paralog", 50.0)], "p", "Group enriched", "Detected in all"),
        ("B", [("Secreted", "uniprot")], 10, [("10090", "ortholog_one2one", 90.0), ("10116", "ortholog_one2one", 99.0)], None, "other", None),
        ("C", None, None, None, None, None, None),
    ]
    got = {r.targetId: tuple(r)[1:] for r in targets.annotation_features(spark.createDataFrame(rows, schema)).collect()}
    assert got["A"] == (0.0, 0.0, -1.0, -0.5, None, 1.0, 0.75, -1.0)
    assert got["B"] == (0.0, 1.0, 1.0, None, 0.5, None, None, None)
    assert got["C"] == (None,) * 8
