"""Panel, disorder and biomarker evidence, genotypes, variant views and gene models, on rows worked out by hand."""

import json

import pytest
from pyspark.sql import functions as F

from evidentia.plans import gene_models, genotypes, variant_views
from evidentia.plans.molecules import drug_name_lookup
from evidentia.session import work_path


def test_only_new_texts_reach_the_extractor(spark):
    # made-up annotation texts
    texts = spark.createDataFrame([("known",), ("new one",), ("new one",), (None,)], f"{genotypes.TEXT} string")
    cache = spark.createDataFrame([("known", ["stored"])], f"{genotypes.TEXT} string, phenotypeText array<string>")
    got = genotypes.extract_phrases(texts, cache, lambda: lambda batch: [t.split() for t in batch]).collect()
    assert {r[0]: r[1] for r in got} == {"known": ["stored"], "new one": ["new", "one"]} and len(got) == 2


def test_zero_scores_support_no_source(spark):
    changes = spark.createDataFrame(
        [("v1", "G", ["P2", "P1"]), ("v2", "G", None), ("v3", "G", None)], "variantId string, targetId string, uniprotAccessions array<string>"
    )
    support = [("v1", "eva", "e1", "D1", 0.5), ("v1", "eva", "e2", "D1", 0.5), ("v1", "eva", "e3", "D2", 0.6), ("v1", "mol_qtl", "q", None, None), ("v2", "eva", "e4", "D1", 0.0)]
    got = variant_views.coding_variant_view(
        changes,
        spark.createDataFrame(support, "variantId string, datasourceId string, evidenceId string, diseaseId string, score double"),
        spark.createDataFrame([("D1", ["A"]), ("D2", ["B", "A"])], "id string, therapeuticAreas array<string>"),
        spark.createDataFrame([("G", [("P1", "uniprot_swissprot"), ("P2", "other")])], "id string, proteinIds array<struct<id: string, source: string>>"),
    ).collect()
    got = {r.variantId: r for r in got}
    assert set(got) == {"v1", "v2"}
    assert got["v1"].diseases == ["D1", "D2"] and got["v1"].therapeuticAreas == ["A", "B"] and got["v1"].uniprotAccessions == ["P1"]
    assert [(s.datasourceId, s.datasourceCount) for s in got["v1"].datasources] == [("mol_qtl", 1), ("eva", 3)]
    assert got["v2"].datasources == [] and got["v2"].diseases == []


def test_variant_annotations_are_written_in_order(spark):
    locus = [("2_20_A_C", 0.5), ("2_3_A_C", 0.4), ("chrUn_1_A_C", 0.1)]
    fields = "pValueMantissa: double, pValueExponent: int, beta: double, is95CredibleSet: boolean, is99CredibleSet: boolean"
    sets = [("L", "S", "2_20_A_C", "m", [(v, p, 1.0, -8, 0.1, True, True) for v, p in locus])]
    rows = variant_views.annotation_rows(
        spark.createDataFrame(sets, f"studyLocusId string, studyId string, variantId string, finemappingMethod string, locus array<struct<variantId: string, posteriorProbability: double, {fields}>>"),
        spark.createDataFrame([("L", "G1", 0.4), ("L", "G2", 0.4), ("L", "G3", 0.1)], "studyLocusId string, geneId string, score double"),
        spark.createDataFrame([("S", "gwas", ["D1", "D2"], None, None)], "studyId string, studyType string, diseaseIds array<string>, geneId string, biosampleId string"),
        spark.createDataFrame([("B", "blood")], "biosampleId string, biosampleName string"),
    )
    folder = work_path(spark, "annotations")
    for _ in range(2):
        variant_views.write_variant_annotations(rows, folder)
    lines = [r.value.split("\t") for r in spark.read.text(f"{folder}/gwas").collect()]
    assert [line[1] for line in lines] == ["3", "3", "20", "20"]
    assert {line[16] for line in lines} == {"G1", "G2"} and {line[18] for line in lines} == {"D1|D2"}
    assert spark.read.text(f"{folder}/qtl").isEmpty()


def test_gene_documents_may_lack_lists(spark):
    gene = {"id": "G1", "name": "A", "seq_region_name": "X", "start": 1, "end": 2, "strand": 1}
    document = {"genes": [{**gene, "transcripts": [{"id": "T1", "Uniprot/SWISSPROT": ["P1"]}]}, {**gene, "id": "G2"}, {**gene, "id": "G3", "seq_region_name": "KI27"}]}
    files = spark.createDataFrame([(json.dumps(document, indent=1),), (None,)], "content string")
    got = {r.id: r for r in gene_models.genes_of_documents(files).collect()}
    assert set(got) == {"G1", "G2"} and got["G2"].transcripts == []
    assert got["G1"].transcripts[0].uniprot_swissprot == ["P1"] and got["G1"].transcripts[0].exons == []
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        gene_models.genes_of_documents(spark.createDataFrame([("{",)], "content string")).collect()


def test_direct_targets_stand_apart(spark, small_base):
    molecules = spark.read.parquet(f"{small_base}/molecules.parquet")
    known = drug_name_lookup(molecules).where("name is not null").orderBy("name").first()
    # made-up annotation text
    rows = [(1, "7_5_A_A,G", "text", "G1", [(known.name.upper(),), ("no such drug",)])]
    schema = f"annotationId long, genotypeId string, {genotypes.TEXT} string, targetFromSourceId string, drugs array<struct<drugFromSource: string>>"
    got = genotypes.annotated_genotypes(
        spark.createDataFrame(rows, schema),
        spark.createDataFrame([("text", ["made-up effect"])], f"{genotypes.TEXT} string, phenotypeText array<string>"),
        spark.read.parquet(f"{small_base}/disease_terms.parquet"),
        molecules,
        spark.createDataFrame([([known.drugId], ["G1", "G2"], "x")], "chemblIds array<string>, targets array<string>, actionType string"),
    ).collect()
    assert {(r.isDirectTarget, r.variantId, r.phenotypeText, tuple(map(tuple, r.drugs))) for r in got} == {
        (True, "7_5_A_G", "made-up effect", ((known.name, known.drugId),)),
        (False, "7_5_A_G", "made-up effect", (("no such drug", None),)),
    }
