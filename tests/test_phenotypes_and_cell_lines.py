"""Phenotype, mouse model, cell line and partner screen jobs, on rows worked out by hand."""

import pytest

from evidentia.plans import cell_lines

TERMS = (
    "id string, type string, lbl string, meta struct<deprecated: boolean, xrefs: array<struct<val: string>>, "
    "synonyms: array<struct<pred: string, val: string>>, basicPropertyValues: array<struct<pred: string, val: string>>>"
)


@pytest.fixture(scope="module")
def terms(spark):
    successor = [("x/IAO_0100001", "x/EFO_1")]
    rows = [
        ("x/EFO_1", "CLASS", "Asthma", (False, [("OMIM:1",)], [("exact", "wheeze")], None)),
        ("x/EFO_2", "CLASS", "old asthma", (True, [("OMIM:2",)], None, successor)),
        ("x/EFO_3", "CLASS", "cough", (False, None, None, None)),
    ]
    return spark.createDataFrame(rows, TERMS)


@pytest.fixture(scope="module")
def mouse(spark):
    matches = [
        ("MGI:1#het", "M1", "bg", "a/a", "OMIM:1", "asthma", 41.0),
        ("MGI:2", "M1", "bg", "a/a", "OMIM:1", "asthma", 80.0),
        ("MGI:2", "M1", "bg", "a/a", "OMIM:9", "none", 40.9),
        ("MGI:2", "M2", "bg", "a/a", "OMIM:1", "asthma", None),
    ]
    return (
        spark.createDataFrame(
            matches,
            "modelId string, markerId string, modelGeneticBackground string, modelDescription string, diseaseId string, diseaseTerm string, diseaseModelAvgNorm double",
        ),
        spark.createDataFrame([("MGI:1#het", "MP:3 x,MP:3"), ("MGI:2", "MP:2 y MP:3")], "modelId string, modelPhenotypes string"),
        spark.createDataFrame([("M1", "Abc", "EM1", ["H1", "H2"]), ("M2", "Def", None, ["H1"])], "markerId string, symbol string, mouseGeneId string, humanGeneIds array<string>"),
        spark.createDataFrame(
            [("MP:0000001", "root", "MP", []), ("MP:2", "top", "MP", ["MP:0000001"]), ("MP:3", "leaf", "MP", ["MP:2"]), ("HP:3", "human", "HP", [])],
            "id string, label string, ontology string, parents array<string>",
        ),
        spark.createDataFrame([("MP:3", "11|12", "M1|M9"), ("MP:2", "13", "M2")], "phenotypeId string, literature string, markerIds string"),
    )


def test_essentiality_prefers_damaging_mutations(spark):
    matrices = [
        ("C1", "geneEffect", [("A (1)", -1.0), ("B (2)", None)]),
        ("C1", "damagingMutation", [("A (1)", 1.0)]),
        ("C1", "hotspotMutation", [("A (1)", 2.0), ("B (2)", 1.0)]),
        ("C2", "geneEffect", [("A (1)", 0.5)]),
        ("C2", "hotspotMutation", [("A (1)", 1.0)]),
    ]
    models = [("C1", "S1", None, None, "Cancer", "Lung"), ("C2", None, "L2", "x", "Cancer", "Toe")]
    got = cell_lines.essentiality(
        spark.createDataFrame(matrices, "modelId string, matrix string, values array<struct<gene: string, value: double>>"),
        spark.createDataFrame(models, "modelId string, sangerModelId string, cellLineName string, ccleName string, primaryDisease string, lineage string"),
        spark.createDataFrame([("lung", "lung tissue", "U1")], "tissueFromSource string, tissueName string, tissueId string"),
        spark.createDataFrame([("A (1)",)], "gene string"),
    ).collect()
    assert [(r.targetSymbol, r.isEssential) for r in got] == [("A", True)]
    screens = {t.tissueName: t.screens for t in got[0].depMapEssentiality}
    assert {(t, s.cellLineName, s.mutation) for t, found in screens.items() for s in found} == {
        ("lung tissue", "Cancer cells", "damaging"),
        ("other", "L2", "hotspot"),
    }


def test_screens_need_every_replicate_and_no_control(spark):
    studies = [
        ("S", "PRJ1", "D1|D2|D1", "a", "ctl", "neg_fdr,pos_fdr", 0.05, "c", "T"),
        ("S", "PRJ1", "D1|D2|D1", "b", "ctl", "neg_fdr,pos_fdr", 0.05, "c", "T"),
        ("X", "other", "D1", "a", None, "neg_fdr", 0.05, "c", "T"),
    ]
    low, high = (0.5, 0.001, -2.0, 0.5, 0.9, 2.0), (0.5, 0.9, -2.0, 0.5, 0.0001, 2.0)
    results = [
        *[("a", "HIT_1", *low), ("a", "HIT_2", *low), ("b", "HIT_1", *high)],
        *[("a", "ONCE_1", *low), ("a", "ONCE_2", *low)],
        *[("a", "BOTH", *low), ("b", "BOTH", *low), ("ctl", "BOTH", *low)],
    ]
    got = cell_lines.replicated_screen_evidence(
        spark.createDataFrame(
            studies,
            "studyId string, projectId string, diseases string, dataFile string, controlDataset string, filterColumn string, threshold double, contrast string, cellType string",
        ),
        spark.createDataFrame(
            results, "dataFile string, id string, neg_p_value double, neg_fdr double, neg_lfc double, pos_p_value double, pos_fdr double, pos_lfc double"
        ),
        "PRJ",
    ).collect()
    assert sorted((r.targetFromSourceId, r.diseaseFromSourceMappedId, r.resourceScore, r.log2FoldChangeValue, r.statisticalTestTail) for r in got) == [
        ("HIT", d, 0.0001, 2.0, "upper tail") for d in ("D1", "D2")
    ]
