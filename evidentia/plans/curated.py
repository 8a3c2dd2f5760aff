"""Curated provider records turned into evidence and drug and safety datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.functions.text import dash_to_null, lenient_double
from evidentia.plans.burden_evidence import provider_set
from evidentia.sources.archives import adverse_event_reports

HIGH_QUALITY = "High-quality chemical probes"

ADVERSE_EVENT = (
    "struct<safetyreportid: string, serious: string, seriousnessdeath: string, receiptdate: string, "
    "patient: struct<patientsex: string, reaction: array<struct<reactionmeddrapt: string, reactionoutcome: string>>, "
    "drug: array<struct<medicinalproduct: string, drugcharacterization: string>>>, "
    "primarysource: struct<qualification: string, reportercountry: string>>"
)


def gene_validity_evidence(records: DataFrame) -> DataFrame:
    """Expert panels' gene-disease classifications as evidence, one row per distinct claim."""
    return records.select(
        F.lit("clingen").alias("datasourceId"),
        F.lit("genetic_literature").alias("datatypeId"),
        F.trim("geneSymbol").alias("targetFromSourceId"),
        F.col("diseaseLabel").alias("diseaseFromSource"),
        F.translate("diseaseId", ":", "_").alias("diseaseFromSourceMappedId"),
        F.array("moi").alias("allelicRequirements"),
        F.array(F.struct(F.col("onlineReport").alias("url"))).alias("urls"),
        F.col("classification").alias("confidence"),
        F.col("classificationDate").substr(1, 10).try_cast("date").cast("string").alias("releaseDate"),
        F.col("expertPanel").alias("studyId"),
    ).distinct()


def warnings_by_molecule(records: DataFrame) -> DataFrame:
    """Drug warnings with references as id, source and url."""
    references = F.transform(
        "warning_refs", lambda r: F.struct(r["ref_id"].alias("id"), r["ref_type"].alias("source"), r["ref_url"].alias("url"))
    )
    return records.select(
        F.col("warning_id").alias("id"),
        F.col("molecule_chembl_ids").alias("chemblIds"),
        F.col("warning_type").alias("warningType"),
        F.col("warning_class").alias("toxicityClass"),
        F.col("warning_country").alias("country"),
        F.col("warning_description").alias("description"),
        F.col("warning_year").alias("year"),
        references.alias("references"),
        F.col("efo_id").alias("efoId"),
        F.col("efo_term").alias("efoTerm"),
        F.col("efo_id_for_warning_class").alias("efoIdForWarningClass"),
    ).distinct()


def probes_by_target(probes: DataFrame, targets: DataFrame, sets: DataFrame, molecules: DataFrame) -> DataFrame:
    """Human probe-target pairs with origin, quality, scores, drug id and the sets that list the probe.

    The high-quality set is a flag, not a link. Drug ids unknown to ``molecules`` are null; a probe that no
    other set lists has null urls.
    """
    links = sets.where(F.col("sourceUrl").startswith("http")).select(F.col("compoundSet").alias("niceName"), F.col("sourceUrl").alias("url"))
    listed = probes.select("pdid", F.explode("compoundSets").alias("niceName")).where(F.col("niceName") != HIGH_QUALITY)
    urls = listed.join(links, "niceName", "left").groupBy("pdid").agg(F.array_sort(F.collect_set(F.struct("niceName", "url"))).alias("urls"))
    drugs = molecules.select(F.col("molecule_chembl_id").alias("drugId")).distinct()
    origin = F.array_compact(
        F.array(F.when(F.col("experimentalProbe") == 1, "experimental"), F.when(F.col("calculatedProbe") == 1, "calculated"))
    )
    described = (
        probes.join(drugs, F.col("chemblId") == F.col("drugId"), "left")
        .join(urls, "pdid", "left")
        .select(
            "pdid",
            F.col("compoundName").alias("id"),
            "drugId",
            origin.alias("origin"),
            dash_to_null("controlName").alias("control"),
            F.coalesce(F.array_contains("compoundSets", HIGH_QUALITY), F.lit(False)).alias("isHighQuality"),
            "urls",
        )
    )
    human = targets.where("organism = 'Homo sapiens' and geneName != '-'").select(
        "pdid",
        F.col("uniprotId").alias("targetFromSourceId"),
        F.split(dash_to_null("action"), ";").alias("mechanismOfAction"),
        lenient_double("probeLikenessScore").alias("probesDrugsScore"),
        lenient_double("probeMinerScore").alias("probeMinerScore"),
        lenient_double("cellsScore").alias("scoreInCells"),
        lenient_double("organismsScore").alias("scoreInOrganisms"),
    )
    return human.join(described, "pdid").withColumnRenamed("pdid", "drugFromSourceId").distinct()


def evidence_gene_validity(spark: SparkSession, base: str) -> DataFrame:
    """Curated gene-disease validity evidence with confidence, inheritance and report link."""
    return gene_validity_evidence(provider_set(spark, base, "curated_records", "gene_validity"))


def drug_warnings(spark: SparkSession, base: str) -> DataFrame:
    """Drug warnings with renamed fields and reshaped references."""
    return warnings_by_molecule(provider_set(spark, base, "curated_records", "drug_warning_records"))


def chemical_probes(spark: SparkSession, base: str) -> DataFrame:
    """Chemical probes of human genes with their quality, scores and links."""
    sheets = (provider_set(spark, base, "curated_records", s) for s in ("probes", "probe_targets", "probe_sets"))
    return probes_by_target(*sheets, tables.read(spark, base, "molecules"))


def adverse_events(spark: SparkSession, base: str) -> DataFrame:
    """One nested row per adverse event report of the delivered JSON documents."""
    files = spark.read.parquet(f"{base}/adverse_event_files.parquet").where(F.col("content").isNotNull())
    return adverse_event_reports(files.select(F.col("content").alias("line")), ADVERSE_EVENT)
