"""Safety liabilities and panel, driver and screen evidence, on rows worked out by hand."""

import tempfile

from evidentia.plans import gene_evidence

UP, DOWN = "Activation/Increase/Upregulation", "Inhibition/Decrease/Downregulation"


def test_panel_entries(spark):
    schema = (
        "geneSymbol string, diseaseName string, diseaseMim string, diseaseMondo string, allelicRequirement string, "
        "confidence string, variantConsequence string, publications string, panel string"
    )
    rows = [
        ("A", "A-related palsy", "12", None, "mono", "strong", "absent gene product; uncertain; new", "1; 2", "p"),
        ("B", "gout", "No disease mim", None, None, "limited", "new", None, "p"),
        ("C", "gout", "12", "MONDO:7", None, "limited", None, "3", "p"),
    ]
    a, b, c = gene_evidence.gene_panel_evidence(spark.createDataFrame(rows, schema)).collect()
    assert (a.diseaseFromSource, a.diseaseFromSourceId, a.variantFunctionalConsequenceId, a.literature) == ("palsy", "OMIM:12", "SO_0002317", ["1", "2"])
    assert (b.diseaseFromSourceId, b.variantFunctionalConsequenceId, b.literature, b.allelicRequirements) == (None, None, None, None)
    assert c.diseaseFromSourceMappedId == "MONDO_7"


def test_panel_validation_writes_every_row_once(spark, small_base):
    flagged = gene_evidence.validate_gene_panel_evidence(spark, small_base).collect()
    folder = tempfile.mkdtemp(prefix="panels-")
    for _ in range(2):
        valid, rejected = (spark.read.parquet(p) for p in gene_evidence.run_gene_panel_validation(spark, small_base, folder))
    assert (valid.count(), rejected.count()) == (sum(not r.qualityControls for r in flagged), sum(bool(r.qualityControls) for r in flagged))
    assert valid.where("targetId is null or diseaseId is null or score is null").count() == 0


def test_drivers_cite_papers(spark):
    genes = spark.createDataFrame(
        [("A", c, "X", "x", role, 3, "m,n", 0.1) for c, role in (("1", "Act"), ("2", "LoF"), ("3", "amb"), ("none", "Act"))],
        "symbol string, cohort string, cancer string, cancerName string, role string, samples long, methods string, qvalueCombination double",
    )
    cited = [("1", "DOI: 10.1038/ng.2529"), ("2", "WEB: page"), ("3", "PMID: 5")]
    cohorts = spark.createDataFrame([(c, c, c, r) for c, r in cited], "cohort string, cohortNick string, cohortName string, reference string")
    cancers = spark.createDataFrame([("X", "x", " EFO_1 ")], "acronym string, name string, diseaseId string")
    got = {r.cohortId: r for r in gene_evidence.cancer_driver_evidence(genes, cohorts, cancers).collect()}
    assert {c: r.literature for c, r in got.items()} == {"1": ["23334666"], "2": None, "3": ["5"]}
    assert {r.mutatedSamples[0].functionalConsequenceId for r in got.values()} == {"SO_0002053", "SO_0002054", None}
    assert got["1"].diseaseFromSourceMappedId == "EFO_1"


def test_screen_hits_per_disease(spark):
    results = spark.createDataFrame(
        [("s", "A", 1.0, 0.1, "Positive Hit"), ("s", "B", 1.0, 0.1, "Non-Hit"), ("t", "A", 1.0, 0.1, "Negative Hit")],
        "studyId string, gene string, phenotype double, pValue double, hitClass string",
    )
    studies = spark.createDataFrame(
        [("s", "l", "c", "WT", "size"), ("t", "l", "c", "WT", "size")], "studyId string, library string, cellType string, genotype string, phenotype string"
    )
    diseases = spark.createDataFrame([("s", "E1, E2", None), ("t", None, None)], "studyId string, diseaseIds string, contrast string")
    got = gene_evidence.public_screen_evidence(results, studies, diseases).collect()
    assert sorted((r.targetFromSourceId, r.diseaseFromSourceMappedId, r.contrast, r.statisticalTestTail) for r in got) == [
        ("A", "E1", "size", "upper tail"),
        ("A", "E2", "size", "upper tail"),
    ]
