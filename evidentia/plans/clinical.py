"""Clinical reports: remap diseases, title, flag, split, and derive indications and targets.

A report (trial, label or curated record) names drugs and diseases as arrays
of structs. Curation keeps one row per report id, validates its disease ids
against the ontology, adds a display title and three quality flags, and
splits off reports that fail them. Indications, clinical targets and
known-drug evidence are then grouped from the passing reports.

Per-report work uses array functions inside the row. Drug-disease pairs are
exploded per report (bounded by the report's own arrays) and compared with
anti-joins, so no report list is ever collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.functions.columns import capitalise_words, stage_from_rank, stage_rank, stage_score
from evidentia.operators.quality import QC, split_by_flags
from evidentia.plans.evidence import disease_lookup, live_terms
from evidentia.session import work_path

UNAPPROVED_PHASE4 = "PHASE_IV_NOT_APPROVED"
UNVALIDATED_INDICATION = "UNVALIDATED_INDICATION"
INDIRECT_PURPOSE = "INDIRECT_PRIMARY_PURPOSE"
EXCLUDING_FLAGS = (UNAPPROVED_PHASE4, UNVALIDATED_INDICATION, INDIRECT_PURPOSE)

# Primary purposes that do not make a trial therapeutic evidence.
INDIRECT_PURPOSES = ("DEVICE_FEASIBILITY", "DIAGNOSTIC")
APPROVED_STAGES = ("APPROVAL", "PREAPPROVAL")

DISEASE_STRUCT = "struct<diseaseFromSource:string,diseaseId:string>"


def distinct_reports(reports: DataFrame) -> DataFrame:
    """One row per report id; rows equal in id are copies."""
    return reports.dropDuplicates(["id"])


def remap_report_diseases(reports: DataFrame, terms: DataFrame) -> DataFrame:
    """Validate disease ids inside ``diseases``: keep live ids, replace obsolete ones, null unknown ones.

    The array becomes distinct structs sorted by label then id, and null when
    the input is null or empty or any entry lacks a label.
    """
    lut = disease_lookup(terms)
    items = reports.select("id", F.explode("diseases").alias("d"))
    mapped = items.join(lut, F.col("d.diseaseId") == lut["alias"], "left").select(
        "id",
        F.struct(F.col("d.diseaseFromSource").alias("diseaseFromSource"), lut["diseaseId"].alias("diseaseId")).alias(
            "d"
        ),
        F.col("d.diseaseFromSource").isNull().alias("_noLabel"),
    )
    per = mapped.groupBy("id").agg(
        F.array_sort(F.collect_set("d")).alias("_diseases"), F.bool_or("_noLabel").alias("_anyNoLabel")
    )
    out = reports.join(per, "id", "left")
    keep_null = F.col("diseases").isNull() | (F.size("diseases") == 0) | F.coalesce(F.col("_anyNoLabel"), F.lit(False))
    return out.withColumn(
        "diseases", F.when(keep_null, F.lit(None).cast(f"array<{DISEASE_STRUCT}>")).otherwise(F.col("_diseases"))
    ).drop("_diseases", "_anyNoLabel")


def report_titles_from(reports: DataFrame) -> DataFrame:
    """``title``: the official title, else 'Report in <stage> stage for <drug(s)> and <disease(s)>'."""
    stage = capitalise_words(F.regexp_replace("clinicalStage", "_", " "))

    def one_or_count(arr: str, field: str, noun: str) -> F.Column:
        n = F.size(arr)
        return (
            F.when(F.col(arr).isNull(), F.lit(None))
            .when(n == 1, capitalise_words(F.col(arr)[0][field]))
            .otherwise(F.concat(n.cast("string"), F.lit(noun)))
        )

    generated = F.concat_ws(
        "",
        F.lit("Report in "),
        stage,
        F.lit(" stage for "),
        one_or_count("drugs", "drugFromSource", " molecules"),
        F.lit(" and "),
        one_or_count("diseases", "diseaseFromSource", " diseases"),
    )
    return reports.withColumn("title", F.coalesce(F.col("officialTitle"), generated))


def report_pairs(reports: DataFrame) -> DataFrame:
    """(id, drugId, diseaseId): each mapped drug crossed with each mapped disease of a report."""
    drugs = F.filter("drugs", lambda d: d["drugId"].isNotNull())
    diseases = F.filter(F.coalesce("diseases", F.array().cast(f"array<{DISEASE_STRUCT}>")), lambda d: d["diseaseId"].isNotNull())
    return (
        reports.select("id", F.explode(drugs).alias("dr"), diseases.alias("_ds"))
        .select("id", F.col("dr.drugId").alias("drugId"), F.explode("_ds").alias("ds"))
        .select("id", "drugId", F.col("ds.diseaseId").alias("diseaseId"))
    )


def indirect_purpose_flags_from(reports: DataFrame) -> DataFrame:
    return reports.select("id", F.coalesce(F.col("primaryPurpose").isin(*INDIRECT_PURPOSES), F.lit(False)).alias("flagged"))


def _approved_pairs(reports: DataFrame, pairs: DataFrame) -> DataFrame:
    approved_ids = reports.where(F.col("clinicalStage").isin(*APPROVED_STAGES)).select("id")
    return pairs.join(approved_ids, "id", "left_semi").select("drugId", "diseaseId").distinct()


def unapproved_phase4_flags_from(reports: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phase 4 reports holding a drug-disease pair that no approval or pre-approval report holds."""
    phase4 = reports.where(F.col("clinicalStage") == "PHASE_4").select("id")
    unsupported = (
        pairs.join(phase4, "id", "left_semi")
        .join(_approved_pairs(reports, pairs), ["drugId", "diseaseId"], "left_anti")
        .select("id")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return reports.select("id").join(unsupported, "id", "left").select(
        "id", F.coalesce("_hit", F.lit(False)).alias("flagged")
    )


def unvalidated_indication_flags_from(reports: DataFrame, pairs: DataFrame) -> DataFrame:
    """Reports holding a pair that neither a single-drug single-disease report nor an approval holds."""
    n_drugs = F.size(F.array_distinct(F.transform("drugs", lambda d: d["drugFromSource"])))
    n_diseases = F.size(F.array_distinct(F.transform("diseases", lambda d: d["diseaseFromSource"])))
    simple_ids = reports.where((n_drugs == 1) & (n_diseases == 1)).select("id")
    simple = pairs.join(simple_ids, "id", "left_semi").select("drugId", "diseaseId")
    trusted = simple.unionByName(_approved_pairs(reports, pairs)).distinct()
    untrusted = (
        pairs.join(trusted, ["drugId", "diseaseId"], "left_anti").select("id").distinct().withColumn("_hit", F.lit(True))
    )
    return reports.select("id").join(untrusted, "id", "left").select(
        "id", F.coalesce("_hit", F.lit(False)).alias("flagged")
    )


def curate_reports(reports: DataFrame, terms: DataFrame) -> DataFrame:
    """One row per report with remapped diseases, a title and its quality flags (input flags kept).

    The remapped reports are written to the work folder once, as every flag reads them.
    """
    spark, path = reports.sparkSession, work_path(reports.sparkSession, "remapped-reports")
    report_titles_from(remap_report_diseases(distinct_reports(reports), terms)).write.parquet(path)
    r = spark.read.parquet(path)
    pairs = report_pairs(r)
    p4 = unapproved_phase4_flags_from(r, pairs).withColumnRenamed("flagged", "_p4")
    uv = unvalidated_indication_flags_from(r, pairs).withColumnRenamed("flagged", "_uv")
    ip = indirect_purpose_flags_from(r).withColumnRenamed("flagged", "_ip")
    r = r.join(p4, "id").join(uv, "id").join(ip, "id")
    added = F.array_compact(
        F.array(
            F.when(F.col("_p4"), F.lit(UNAPPROVED_PHASE4)),
            F.when(F.col("_uv"), F.lit(UNVALIDATED_INDICATION)),
            F.when(F.col("_ip"), F.lit(INDIRECT_PURPOSE)),
        )
    )
    qc = F.array_sort(F.array_distinct(F.concat(F.coalesce(QC, F.array().cast("array<string>")), added)))
    return r.withColumn(QC, qc).drop("_p4", "_uv", "_ip")


def passing_reports(curated: DataFrame) -> DataFrame:
    return split_by_flags(curated, EXCLUDING_FLAGS)[0]


def mechanism_pairs(mechanisms: DataFrame) -> DataFrame:
    """(drugId, targetId, actionType): each molecule of a mechanism with each of its target genes."""
    m = mechanisms.select(F.explode("chemblIds").alias("drugId"), "targets", "actionType")
    return (
        m.select("drugId", F.explode("targets").alias("targetId"), "actionType")
        .where(F.col("drugId").isNotNull() & F.col("targetId").isNotNull())
    )


# ---------------------------------------------------------------- queries

QC_COLUMNS = ["id", "source", "clinicalStage", "drugs", "diseases", "title", QC]


def _reports(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "clinical_reports")


def _terms(spark: SparkSession, base: str) -> DataFrame:
    return tables.read(spark, base, "disease_terms")


def report_disease_remap(spark: SparkSession, base: str) -> DataFrame:
    """Disease ids inside each report validated: current kept, obsolete replaced, unknown nulled."""
    r = remap_report_diseases(distinct_reports(_reports(spark, base)), _terms(spark, base))
    return r.select("id", "diseases")


def report_titles(spark: SparkSession, base: str) -> DataFrame:
    """A display title for every report, generated when the official title is missing."""
    r = remap_report_diseases(distinct_reports(_reports(spark, base)), _terms(spark, base))
    return report_titles_from(r).select("id", "title")


def indirect_purpose_flags(spark: SparkSession, base: str) -> DataFrame:
    """Reports whose primary purpose is diagnostic or device feasibility."""
    return indirect_purpose_flags_from(distinct_reports(_reports(spark, base)))


def unapproved_phase4_flags(spark: SparkSession, base: str) -> DataFrame:
    """Phase 4 reports with a drug-disease pair that no approval or pre-approval supports."""
    r = remap_report_diseases(distinct_reports(_reports(spark, base)), _terms(spark, base))
    return unapproved_phase4_flags_from(r, report_pairs(r))


def unvalidated_indication_flags(spark: SparkSession, base: str) -> DataFrame:
    """Reports with a drug-disease pair never seen in a simple study or an approval."""
    r = remap_report_diseases(distinct_reports(_reports(spark, base)), _terms(spark, base))
    return unvalidated_indication_flags_from(r, report_pairs(r))


def clinical_report_qc(spark: SparkSession, base: str) -> DataFrame:
    """Curated reports: remapped diseases, titles and the three quality flags."""
    return curate_reports(_reports(spark, base), _terms(spark, base)).select(*QC_COLUMNS)


def run_clinical_report_qc(spark: SparkSession, base: str, destination: str) -> tuple[str, str]:
    """The curation step: write the curated report table and the excluded reports, overwriting both."""
    dest = destination.rstrip("/")
    curate_reports(_reports(spark, base), _terms(spark, base)).write.mode("overwrite").parquet(f"{dest}/_curated_all")
    curated = spark.read.parquet(f"{dest}/_curated_all")
    kept, excluded = split_by_flags(curated, EXCLUDING_FLAGS)
    curated.write.mode("overwrite").parquet(f"{dest}/clinical_report")
    excluded.write.mode("overwrite").parquet(f"{dest}/clinical_report_excluded")
    return f"{dest}/clinical_report", f"{dest}/clinical_report_excluded"


def indications_from(passing: DataFrame) -> DataFrame:
    pairs = report_pairs(passing).join(passing.select("id", "clinicalStage"), "id")
    return pairs.groupBy("drugId", "diseaseId").agg(
        stage_from_rank(F.min(stage_rank("clinicalStage"))).alias("maxClinicalStage"),
        F.array_sort(F.collect_set("id")).alias("clinicalReportIds"),
    )


def clinical_indications(spark: SparkSession, base: str) -> DataFrame:
    """Fully mapped drug-disease indications from passing reports, with best stage and report ids."""
    return indications_from(passing_reports(curate_reports(_reports(spark, base), _terms(spark, base))))


def write_clinical_indications(spark: SparkSession, base: str, destination: str) -> tuple[str, str]:
    """Write indications from passing reports, and the excluded reports separately."""
    curated = curate_reports(_reports(spark, base), _terms(spark, base))
    kept, excluded = split_by_flags(curated, EXCLUDING_FLAGS)
    indications_from(kept).write.mode("overwrite").parquet(f"{destination}/clinical_indication")
    excluded.write.mode("overwrite").parquet(f"{destination}/clinical_indication_excluded")
    return f"{destination}/clinical_indication", f"{destination}/clinical_indication_excluded"


def best_stage_from(reports: DataFrame) -> DataFrame:
    """(drugId, maximumClinicalStage): most advanced stage per drug; WITHDRAWAL and PHASE_4 count as APPROVAL."""
    d = reports.select(F.explode("drugs").alias("d"), "clinicalStage").where(F.col("d.drugId").isNotNull())
    return d.groupBy(F.col("d.drugId").alias("drugId")).agg(
        stage_from_rank(F.min(stage_rank("clinicalStage"))).alias("maximumClinicalStage")
    )


def best_stage_per_drug(spark: SparkSession, base: str) -> DataFrame:
    """Most advanced clinical stage reached by each drug across all reports."""
    return best_stage_from(_reports(spark, base))


def drug_indications_from(reports: DataFrame, terms: DataFrame) -> DataFrame:
    pairs = report_pairs(reports).join(reports.select("id", "clinicalStage"), "id")
    best = pairs.groupBy("drugId", "diseaseId").agg(F.min(stage_rank("clinicalStage")).alias("_rank"))
    names = terms.select(
        F.substring_index("id", "/", -1).alias("diseaseId"), F.lower(F.trim("lbl")).alias("diseaseName")
    ).dropDuplicates(["diseaseId"])
    named = best.join(names, "diseaseId", "left")
    entry = F.struct("diseaseId", "diseaseName", stage_from_rank("_rank").alias("maxClinicalStage"))
    return named.groupBy("drugId").agg(F.array_sort(F.collect_list(entry)).alias("indications"))


def drug_indications(spark: SparkSession, base: str) -> DataFrame:
    """Per drug, the diseases it was tested or approved for, with best stage and a cleaned name."""
    return drug_indications_from(distinct_reports(_reports(spark, base)), _terms(spark, base))


def clinical_targets_from(passing: DataFrame, mechanisms: DataFrame) -> DataFrame:
    pairs = mechanism_pairs(mechanisms).select("drugId", "targetId").distinct()
    drug_reports = passing.select("id", F.explode("drugs").alias("d"), "diseases", "clinicalStage").select(
        "id", F.col("d.drugId").alias("drugId"), "diseases", "clinicalStage"
    ).where(F.col("drugId").isNotNull())
    per_drug = drug_reports.groupBy("drugId").agg(
        F.array_sort(F.collect_set("id")).alias("clinicalReportIds"),
        stage_from_rank(F.min(stage_rank("clinicalStage", fold_approval=False)), fold_approval=False).alias(
            "maxClinicalStage"
        ),
    )
    per_drug_diseases = (
        drug_reports.select("drugId", F.explode("diseases").alias("ds"))
        .groupBy("drugId")
        .agg(F.array_sort(F.collect_set("ds")).alias("diseases"))
    )
    out = pairs.join(per_drug, "drugId").join(per_drug_diseases, "drugId", "left")
    return out.select(
        F.sha2(F.concat("drugId", "targetId"), 256).alias("id"),
        "drugId",
        "targetId",
        F.coalesce("diseases", F.array().cast(f"array<{DISEASE_STRUCT}>")).alias("diseases"),
        "clinicalReportIds",
        "maxClinicalStage",
    )


def clinical_targets(spark: SparkSession, base: str) -> DataFrame:
    """Per drug and target gene, the diseases and passing reports linking them, with the drug's best stage."""
    passing = passing_reports(curate_reports(_reports(spark, base), _terms(spark, base)))
    return clinical_targets_from(passing, tables.read(spark, base, "drug_mechanisms"))


def clinical_precedence_from(passing: DataFrame, mechanisms: DataFrame) -> DataFrame:
    pairs = report_pairs(passing).join(passing.select("id", "clinicalStage"), "id")
    mech = mechanism_pairs(mechanisms).select("drugId", "targetId").distinct()
    rows = pairs.join(mech, "drugId").select(
        F.col("id").alias("clinicalReportId"), "diseaseId", "drugId", "targetId", "clinicalStage"
    ).distinct()
    return rows.select(
        "clinicalReportId",
        "diseaseId",
        "drugId",
        "targetId",
        F.lit("clinical_precedence").alias("datasourceId"),
        F.lit("known_drug").alias("datatypeId"),
        "clinicalStage",
        stage_score("clinicalStage").alias("score"),
        F.lit("protect").alias("directionOnTrait"),
    )


def clinical_precedence_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Known-drug evidence: one row per passing report, disease, drug and target gene of its mechanisms."""
    passing = passing_reports(curate_reports(_reports(spark, base), _terms(spark, base)))
    return clinical_precedence_from(passing, tables.read(spark, base, "drug_mechanisms"))


def map_disease_labels(reports: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, diseaseFromSource, diseaseId, mappedId): report disease entries mapped by normalised name and by id."""
    from evidentia.functions.columns import normalise_label
    from evidentia.plans.ontology import label_lookup

    items = reports.select("id", F.posexplode("diseases").alias("_pos", "d")).select(
        "id", "_pos", F.col("d.diseaseFromSource").alias("diseaseFromSource"), F.col("d.diseaseId").alias("diseaseId")
    )
    key = ["id", "_pos"]
    lookup = label_lookup(terms).select("name", F.col("diseaseId").alias("mappedId"))
    by_label = items.join(lookup, normalise_label("diseaseFromSource") == lookup["name"]).select(*key, "mappedId")
    live = live_terms(terms).select(F.col("id").alias("mappedId"))
    by_id = items.join(live, items["diseaseId"] == live["mappedId"]).select(*key, "mappedId")
    matches = by_label.unionByName(by_id).distinct()
    return items.join(matches, key, "left").select("id", "diseaseFromSource", "diseaseId", "mappedId")


def map_report_disease_labels(spark: SparkSession, base: str) -> DataFrame:
    """Clinical report disease labels and ids mapped to disease terms by normalised name and by id."""
    return map_disease_labels(distinct_reports(_reports(spark, base)), _terms(spark, base))


def map_report_entities(reports: DataFrame, molecules: DataFrame, terms: DataFrame) -> DataFrame:
    """Fill missing drug and disease ids inside reports from names.

    A drug without an id takes the molecule whose lower-cased name equals the
    lower-cased label; a disease without an id takes the live term whose
    normalised label or synonym equals the normalised label, when that name
    names exactly one term. Ids already present are kept.
    """
    from evidentia.functions.columns import normalise_label
    from evidentia.plans.molecules import drug_name_lookup
    from evidentia.plans.ontology import label_lookup

    drugs = drug_name_lookup(molecules)
    names = label_lookup(terms).where(F.col("nameCount") == 1).select("name", F.col("diseaseId").alias("_did"))
    items = reports.select("id", F.posexplode("drugs").alias("_pos", "d"))
    mapped_drugs = (
        items.join(drugs, F.lower(F.col("d.drugFromSource")) == drugs["name"], "left")
        .groupBy("id")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_pos", F.struct(
                    F.col("d.drugFromSource").alias("drugFromSource"),
                    F.coalesce(F.col("d.drugId"), drugs["drugId"]).alias("drugId"),
                ).alias("v")))),
                lambda x: x["v"],
            ).alias("_drugs")
        )
    )
    ditems = reports.select("id", F.posexplode("diseases").alias("_pos", "d"))
    mapped_diseases = (
        ditems.join(names, normalise_label(F.col("d.diseaseFromSource")) == names["name"], "left")
        .groupBy("id")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("_pos", F.struct(
                    F.col("d.diseaseFromSource").alias("diseaseFromSource"),
                    F.coalesce(F.col("d.diseaseId"), F.col("_did")).alias("diseaseId"),
                ).alias("v")))),
                lambda x: x["v"],
            ).alias("_diseases")
        )
    )
    out = reports.join(mapped_drugs, "id", "left").join(mapped_diseases, "id", "left")
    return out.withColumn("drugs", F.when(F.col("drugs").isNull(), F.col("drugs")).otherwise(F.coalesce("_drugs", "drugs"))).withColumn(
        "diseases", F.when(F.col("diseases").isNull(), F.col("diseases")).otherwise(F.coalesce("_diseases", "diseases"))
    ).drop("_drugs", "_diseases")


def clinical_report_ingest(spark: SparkSession, base: str) -> DataFrame:
    """One curated report table from the report feeds, with drug and disease names mapped to ids."""
    reports = distinct_reports(_reports(spark, base))
    mapped = map_report_entities(reports, tables.read(spark, base, "molecules"), _terms(spark, base))
    return curate_reports(mapped, _terms(spark, base)).select(*QC_COLUMNS)
