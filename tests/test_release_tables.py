"""Release tables whose rules are short enough to be worked out again in plain Python."""

from evidentia import tables
from evidentia.plans import cell_lines, molecules, ontology


def test_phenotype_terms(spark):
    term = "id string, lbl string, type string, meta struct<deprecated: boolean, basicPropertyValues: array<struct<pred: string, val: string>>>"
    old = [("x#hasAlternativeId", "http://o/HP_9"), ("x#hasAlternativeId", "http://o/HP_8"), ("x#hasOBONamespace", "human_phenotype")]
    terms = [("http://o/HP_1", "All", "CLASS", None), ("http://o/HP_2", "Pain", "CLASS", (False, old)), ("http://o/HP_3", "Gone", "CLASS", (True, None)), ("http://o/EFO_1", "Other", "CLASS", None)]
    edges = spark.createDataFrame([("http://o/HP_2", "is_a", "http://o/HP_1"), ("http://o/HP_2", "is_a", "http://o/HP_3")], "sub string, pred string, obj string")
    got = {r.id: (r.name, r.namespace, r.obsoleteTerms, r.parents) for r in ontology.phenotype_index_from(spark.createDataFrame(terms, term), edges).collect()}
    assert got == {"HP_1": ("All", None, None, None), "HP_2": ("Pain", "human_phenotype", ["HP_8", "HP_9"], ["HP_1"])}


def test_mechanisms_name_known_genes(spark, odd_base):
    known = {r.id for r in tables.read(spark, odd_base, "gene_targets").collect()}
    rows = molecules.drug_mechanisms_index(spark, odd_base).collect()
    merged = molecules.merge_mechanism_references(tables.read(spark, odd_base, "drug_mechanisms")).collect()
    assert len(rows) == sum(r.mechanismOfAction is not None and bool(r.chemblIds) for r in merged) > 0
    assert all(r.knownTargets == sorted(set(r.targets or []) & known) for r in rows)


def test_dependency_evidence_lists_the_cell_lines_of_a_type(spark):
    score = "targetSymbol string, targetId string, diseaseName string, diseaseId string, cancerType string, priority double"
    scores = [("A", "G1", "lung cancer", "D1", "Lung", 50.0), ("A", "G1", "cancer", "D0", "PanCancer", 60.0), ("B", "G2", "bone cancer", "D2", "Bone", 40.0)]
    models = [("m1", "L1", "LUNG", "Airway"), ("m2", "L2", "lung", "Unknown")]
    got = cell_lines.dependency_evidence(
        spark.createDataFrame(scores, score),
        spark.createDataFrame(models, "sangerModelId string, cellLineName string, cancerType string, lineage string"),
        spark.createDataFrame([("airway", "airway tissue", "U1")], "tissueFromSource string, tissueName string, tissueId string"),
    )
    lines = {r.targetFromSource: sorted((x.name, x.tissue) for x in r.diseaseCellLines or []) for r in got.collect()}
    assert lines == {"A": [("L1", "airway tissue"), ("L2", None)], "B": []}
