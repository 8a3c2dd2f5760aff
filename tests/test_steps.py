"""Steps that write tables: what they write reads back whole, also when they run twice."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.functions.columns import H1000
from evidentia.plans import associations, clinical, evidence, molecules
from evidentia.session import work_path
from evidentia.sources.ingest import delimited_to_parquet, read_evidence_json


def bag(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def test_report_step_writes_all_reports_and_the_excluded_ones(spark, odd_base):
    path = work_path(spark, "test-reports")
    for _ in range(2):
        reports, excluded = (spark.read.parquet(p) for p in clinical.run_clinical_report_qc(spark, odd_base, path))
    flagged = {r.id for r in reports.collect() if set(r.qualityControls) & set(clinical.EXCLUDING_FLAGS)}
    assert reports.count() == tables.read(spark, odd_base, "clinical_reports").select("id").distinct().count()
    assert {r.id for r in excluded.collect()} == flagged != set()


def test_molecule_step(spark, odd_base):
    path = work_path(spark, "test-molecules")
    for _ in range(2):
        molecules.run_molecule_index(spark, odd_base, path)
    assert bag(spark.read.parquet(path)) == bag(molecules.molecule_index(spark, odd_base))


def test_split_by_known_gene_loses_no_row(spark, odd_base):
    path = work_path(spark, "test-split")
    evidence.write_known_target_split(spark, odd_base, path)
    kept, excluded = spark.read.parquet(f"{path}/kept"), spark.read.parquet(f"{path}/excluded")
    known = {r.id for r in tables.read(spark, odd_base, "gene_targets").collect()}
    assert kept.count() + excluded.count() == tables.read(spark, odd_base, "evidence_raw").count()
    assert {r.targetFromSourceId for r in kept.select("targetFromSourceId").distinct().collect()} <= known
    assert not {r.targetFromSourceId for r in excluded.select("targetFromSourceId").distinct().collect()} & known


def test_delivery_without_a_required_field_is_rejected(spark):
    path = work_path(spark, "test-delivery")
    spark.createDataFrame([('{"datasourceId": "a", "literature": []}',), ('{"datasourceId": null, "more": 1}',)], "value string").write.text(path)
    rows = read_evidence_json(spark, path, evidence.EVIDENCE_SCHEMA, ["datasourceId"], ["more"]).collect()
    assert sorted((r.datasourceId or "", r.literature, r.more) for r in rows) == [("", None, "1"), ("a", [], None)]
    with pytest.raises(ValueError, match="datatypeId"):
        read_evidence_json(spark, path, evidence.EVIDENCE_SCHEMA, ["datasourceId", "datatypeId"])


def test_delimited_text_keeps_digits_and_spaces(spark):
    source = work_path(spark, "test-text")
    spark.createDataFrame([("id\tname",), ("007\t two words ",), ("8\t",)], "value string").coalesce(1).write.text(source)
    out = delimited_to_parquet(spark, source, work_path(spark, "test-table"))
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == [("007", " two words "), ("8", None)]


def test_scores_of_one_pair_are_ranked_across_bands(spark):
    scores = [1.0, 0.0, *((i * 37 % 500) / 500 for i in range(700))]
    rows = spark.createDataFrame([("G", "D", s) for s in scores] + [("G", "D", None), ("H", "D", 0.5)], "targetId string, diseaseId string, score double")
    want = sum(s / (i + 1) ** 2 for i, s in enumerate(sorted(scores, reverse=True))) / H1000
    for bands in (1, 7, 1024):
        got = {r.targetId: r for r in associations.pair_harmonic_sums(rows, bands).collect()}
        assert got["G"].score == pytest.approx(want, abs=1e-12) and got["G"].scoreCount == len(scores)
        assert got["H"].score == pytest.approx(0.5 / H1000)
    assert associations.pair_harmonic_sums(rows.where(F.lit(False))).collect() == []


def test_rows_without_references_are_dealt_to_many_tasks(spark):
    rows = [(f"gene{i}", None if i % 2 else []) for i in range(200)] + [("cited", [" pmid1 ", "PMID2"])]
    cited = spark.createDataFrame(rows, "targetFromSourceId string, literature array<string>")
    dates = spark.createDataFrame([("PMID1", "2001-02-03"), ("PMID2", "1999-01-01")], "ref string, publicationDate string")
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        found = evidence.resolve_publication_date(cited, dates).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert {r.targetFromSourceId: r.publicationDate for r in found} == {**{f"gene{i}": None for i in range(200)}, "cited": "1999-01-01"}
    sizes = Counter(r.task for r in found if r.literature is None)
    assert max(sizes.values()) < 60


def test_checked_evidence_is_not_yet_flagged_for_duplicates(spark, odd_base):
    from evidentia.plans.profiles import PROFILES

    row = {"datasourceId": "europepmc", "datatypeId": "literature", "targetFromSourceId": "gene", "diseaseFromSourceMappedId": "disease"}
    raw = spark.createDataFrame([row, row], evidence.EVIDENCE_SCHEMA)
    lookups = [tables.read(spark, odd_base, t).limit(0) for t in ("gene_targets", "disease_terms", "literature_index")]
    checked = evidence.check_evidence(raw, *lookups, PROFILES["europepmc"])
    flags = [evidence.DUPLICATED in r.qualityControls for r in checked.collect()]
    assert flags == [False, False]
    assert sorted(evidence.DUPLICATED in r.qualityControls for r in evidence.flag_repeated_evidence(checked).collect()) == [False, True]
