"""Drug index checks against a direct reading of the tables."""

from pyspark.sql import functions as F

from evidentia import tables
from evidentia.plans import clinical, molecules


def test_drug_index_keeps_reported_mechanism_and_probe_molecules(spark, small_base):
    idx = molecules.drug_index(spark, small_base)
    ids = {r.id for r in idx.select("id").collect()}
    mols = {r.molecule_chembl_id for r in tables.read(spark, small_base, "molecules").select("molecule_chembl_id").collect()}
    reported = {r.drugId for r in clinical.best_stage_per_drug(spark, small_base).collect()}
    mech = {
        d
        for r in tables.read(spark, small_base, "drug_mechanisms").select("chemblIds", "targets").collect()
        if r.targets and any(t is not None for t in r.targets)
        for d in (r.chemblIds or [])
        if d is not None
    }
    probed = {r.chemblId for r in tables.read(spark, small_base, "curated_records").select("probes.chemblId").collect()}
    assert ids == mols & (reported | mech | probed) and ids - reported - mech
    assert idx.where(F.col("description").isNull()).count() == 0


def test_description_names_at_most_two_approved_indications(spark, small_base):
    for r in molecules.drug_descriptions(spark, small_base).collect():
        assert r.description.endswith(".")
        assert r.description.count(" and is indicated for ") <= 1


def test_ingest_only_fills_missing_ids(spark, small_base):
    from evidentia.plans.clinical import map_report_entities

    reports = tables.read(spark, small_base, "clinical_reports").dropDuplicates(["id"])
    mapped = map_report_entities(reports, tables.read(spark, small_base, "molecules"), tables.read(spark, small_base, "disease_terms"))
    before = {r.id: r for r in reports.collect()}
    for r in mapped.collect():
        b = before[r.id]
        assert (r.drugs is None) == (b.drugs is None)
        for old, new in zip(b.drugs or [], r.drugs or []):
            assert old.drugFromSource == new.drugFromSource
            if old.drugId is not None:
                assert new.drugId == old.drugId
        for old, new in zip(b.diseases or [], r.diseases or []):
            if old.diseaseId is not None:
                assert new.diseaseId == old.diseaseId
