"""Molecules, mechanisms of action and the drug index.

Per-molecule attributes (synonym kinds, cross-references by source) are
computed with array functions inside each row: no shuffle. Only relations
between molecules (parent and children, names shared by several molecules)
and merges of mechanism records need a grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.functions.columns import stage_from_rank, stage_rank
from evidentia.plans.clinical import best_stage_from, distinct_reports, drug_indications_from

TRADE_NAME = "TRADE_NAME"


def _empty(t: str = "string") -> F.Column:
    return F.array().cast(f"array<{t}>")


def synonym_kinds(molecules: DataFrame) -> DataFrame:
    """(id, tradeNames, synonyms): distinct sorted trade names and other synonyms; [] when none."""
    syn = F.coalesce("molecule_synonyms", F.array())

    def is_trade(s: F.Column) -> F.Column:
        return F.coalesce(F.upper(s["syn_type"]) == TRADE_NAME, F.lit(False))

    def values(arr: F.Column) -> F.Column:
        names = F.filter(F.transform(arr, lambda s: s["molecule_synonym"]), lambda v: v.isNotNull())
        return F.array_sort(F.array_distinct(names))

    return molecules.select(
        F.col("molecule_chembl_id").alias("id"),
        values(F.filter(syn, is_trade)).alias("tradeNames"),
        values(F.filter(syn, lambda s: ~is_trade(s))).alias("synonyms"),
    )


def cross_references(molecules: DataFrame) -> DataFrame:
    """(id, crossReferences): per source, the sorted ids (repeats kept), structs sorted by source."""
    x = F.col("cross_references")
    sources = F.array_sort(F.array_distinct(F.transform(x, lambda r: r["xref_src"])))
    grouped = F.transform(
        sources,
        lambda s: F.struct(
            s.alias("source"),
            F.array_sort(F.transform(F.filter(x, lambda r: r["xref_src"].eqNullSafe(s)), lambda r: r["xref_id"])).alias(
                "ids"
            ),
        ),
    )
    return molecules.where(F.size(x) > 0).select(F.col("molecule_chembl_id").alias("id"), grouped.alias("crossReferences"))


def hierarchy_children(molecules: DataFrame) -> DataFrame:
    """(id, childChemblIds): children of each parent molecule, distinct and sorted."""
    pairs = molecules.select(
        F.col("molecule_chembl_id").alias("child"), F.col("molecule_hierarchy.parent_chembl_id").alias("parent")
    ).where(F.col("parent").isNotNull() & (F.col("parent") != F.col("child")))
    return pairs.groupBy(F.col("parent").alias("id")).agg(F.array_sort(F.collect_set("child")).alias("childChemblIds"))


def molecule_index_from(molecules: DataFrame) -> DataFrame:
    """One row per molecule: name, type, structure, synonyms, cross-references, parent and children."""
    syn = synonym_kinds(molecules)
    xrefs = cross_references(molecules)
    children = hierarchy_children(molecules)
    base = molecules.select(
        F.col("molecule_chembl_id").alias("id"),
        F.col("pref_name"),
        F.coalesce("molecule_type", F.lit("Unknown")).alias("drugType"),
        F.col("molecule_structures.canonical_smiles").alias("canonicalSmiles"),
        F.col("molecule_structures.standard_inchi_key").alias("inchiKey"),
        F.when(
            F.col("molecule_hierarchy.parent_chembl_id") != F.col("molecule_chembl_id"),
            F.col("molecule_hierarchy.parent_chembl_id"),
        ).alias("parentId"),
    )
    out = base.join(syn, "id").join(xrefs, "id", "left").join(children, "id", "left")
    name = F.coalesce(F.col("pref_name"), F.get(F.col("synonyms"), 0), F.col("id"))
    return out.select(
        "id",
        name.alias("name"),
        "drugType",
        "canonicalSmiles",
        "inchiKey",
        "parentId",
        "tradeNames",
        "synonyms",
        "crossReferences",
        "childChemblIds",
    )


def molecule_synonyms_split(spark: SparkSession, base: str) -> DataFrame:
    """Each molecule's synonyms split into trade names and other synonyms."""
    return synonym_kinds(tables.read(spark, base, "molecules"))


def molecule_cross_references(spark: SparkSession, base: str) -> DataFrame:
    """Each molecule's cross-references grouped by source."""
    return cross_references(tables.read(spark, base, "molecules"))


def molecule_hierarchy_children(spark: SparkSession, base: str) -> DataFrame:
    """Child molecules (salts and forms) of each parent molecule."""
    return hierarchy_children(tables.read(spark, base, "molecules"))


def molecule_index(spark: SparkSession, base: str) -> DataFrame:
    """Raw molecule records turned into one row per molecule."""
    return molecule_index_from(tables.read(spark, base, "molecules"))


def run_molecule_index(spark: SparkSession, base: str, destination: str) -> str:
    """The molecule step: write the molecule table, one row per id, overwriting it."""
    molecule_index_from(tables.read(spark, base, "molecules")).write.mode("overwrite").parquet(destination)
    return destination


def drug_name_lookup(molecules: DataFrame) -> DataFrame:
    """(name, drugId): lower-cased molecule names; a name shared by several molecules maps to the greatest id."""
    idx = molecule_index_from(molecules)
    return idx.groupBy(F.lower("name").alias("name")).agg(F.max("id").alias("drugId"))


def resolve_drug_names_from(reports: DataFrame, molecules: DataFrame) -> DataFrame:
    names = (
        reports.select(F.explode("drugs").alias("d"))
        .select(F.col("d.drugFromSource").alias("drugFromSource"))
        .where(F.col("drugFromSource").isNotNull())
        .distinct()
    )
    lut = drug_name_lookup(molecules)
    return names.join(lut, F.lower("drugFromSource") == lut["name"], "left").select("drugFromSource", "drugId")


def resolve_drug_names(spark: SparkSession, base: str) -> DataFrame:
    """Free-text drug names of clinical reports mapped to molecule ids by lower-cased name."""
    return resolve_drug_names_from(tables.read(spark, base, "clinical_reports"), tables.read(spark, base, "molecules"))


def merge_mechanism_references(mechanisms: DataFrame) -> DataFrame:
    """Merge mechanism records equal in every field but their references, uniting references per source."""
    keyed = mechanisms.select(
        "mechanismOfAction",
        "actionType",
        "targetName",
        "targetType",
        F.array_sort(F.array_distinct("chemblIds")).alias("chemblIds"),
        F.array_sort(F.array_distinct("targets")).alias("targets"),
        "references",
    )
    keys = ["mechanismOfAction", "actionType", "targetName", "targetType", "chemblIds", "targets"]
    ref_type = "array<struct<source:string,ids:array<string>,urls:array<string>>>"
    grouped = keyed.groupBy(*keys).agg(
        F.flatten(F.collect_list(F.coalesce("references", F.array().cast(ref_type)))).alias("_refs")
    )
    refs = F.col("_refs")
    sources = F.array_sort(F.array_distinct(F.transform(refs, lambda r: r["source"])))

    def united(s: F.Column, field: str) -> F.Column:
        of_source = F.filter(refs, lambda r: r["source"].eqNullSafe(s))
        return F.array_sort(F.array_distinct(F.flatten(F.transform(of_source, lambda r: F.coalesce(r[field], _empty())))))

    merged = F.transform(sources, lambda s: F.struct(s.alias("source"), united(s, "ids").alias("ids"), united(s, "urls").alias("urls")))
    return grouped.select(*keys, merged.alias("references"))


def mechanism_references(spark: SparkSession, base: str) -> DataFrame:
    """Mechanism records differing only in references merged, with references united per source."""
    return merge_mechanism_references(tables.read(spark, base, "drug_mechanisms"))


# ---------------------------------------------------------------- drug index


def describe_drug(drug_type: F.Column, stage: F.Column, approved: F.Column, investigational: F.Column) -> F.Column:
    """One sentence from a drug's type, best stage and its approved and investigational indication names.

    Up to two approved indications are named (more are counted); the
    investigational ones are counted.
    """
    kind = F.when(drug_type.isNull() | (drug_type == "Unknown"), F.lit("Drug")).otherwise(
        F.concat(drug_type, F.lit(" drug"))
    )
    stage_text = F.lower(F.regexp_replace(stage, "_", " "))
    n_approved = F.size(approved)
    approved_text = (
        F.when(n_approved == 0, F.lit(None))
        .when(n_approved <= 2, F.concat(F.lit(" and is indicated for "), F.array_join(F.slice(approved, 1, 2), " and ")))
        .otherwise(F.concat(F.lit(" and has "), n_approved.cast("string"), F.lit(" approved indications")))
    )
    n_inv = F.size(investigational)
    inv_text = F.when(n_inv > 0, F.concat(F.lit(" and "), n_inv.cast("string"), F.lit(" investigational indication"), F.when(n_inv > 1, F.lit("s")).otherwise(F.lit(""))))
    return F.concat(
        kind,
        F.lit(" with a maximum clinical stage of "),
        F.coalesce(stage_text, F.lit("unknown")),
        F.coalesce(approved_text, F.lit("")),
        F.coalesce(inv_text, F.lit("")),
        F.lit("."),
    )


def drug_index_from(molecules: DataFrame, reports: DataFrame, mechanisms: DataFrame, terms: DataFrame, probes: DataFrame) -> DataFrame:
    """Molecules with a clinical report, a mechanism or a chemical probe, with best stage, indications and a description."""
    from evidentia.plans.clinical import mechanism_pairs

    idx = molecule_index_from(molecules)
    best = best_stage_from(reports)
    indications = drug_indications_from(distinct_reports(reports), terms).withColumnRenamed("drugId", "id")
    with_mechanism = mechanism_pairs(mechanisms).select(F.col("drugId").alias("id")).distinct().withColumn("_mech", F.lit(True))
    reported = best.withColumnRenamed("drugId", "id")
    out = (
        idx.join(reported, "id", "left")
        .join(with_mechanism, "id", "left")
        .join(indications, "id", "left")
        .join(probes.select(F.col("chemblId").alias("id"), F.lit(True).alias("_probe")).distinct(), "id", "left")
        .where(F.coalesce("maximumClinicalStage", F.col("_mech").cast("string"), F.col("_probe").cast("string")).isNotNull())
    )
    ind = F.coalesce("indications", F.array())
    approved = F.array_sort(F.array_distinct(F.transform(
        F.filter(ind, lambda i: (i["maxClinicalStage"] == "APPROVAL") & i["diseaseName"].isNotNull()), lambda i: i["diseaseName"]
    )))
    investigational = F.filter(ind, lambda i: i["maxClinicalStage"] != "APPROVAL")
    stage = F.coalesce("maximumClinicalStage", F.lit("UNKNOWN"))
    return out.select(
        "id",
        "name",
        "drugType",
        "synonyms",
        "tradeNames",
        "crossReferences",
        "parentId",
        "childChemblIds",
        stage.alias("maximumClinicalStage"),
        F.coalesce("_mech", F.lit(False)).alias("hasMechanismOfAction"),
        "indications",
        describe_drug(F.col("drugType"), stage, approved, investigational).alias("description"),
    )


def drug_index(spark: SparkSession, base: str) -> DataFrame:
    """The drug index: molecules with reports, mechanisms or probes, best stage, indications and a description."""
    return drug_index_from(
        tables.read(spark, base, "molecules"),
        tables.read(spark, base, "clinical_reports"),
        tables.read(spark, base, "drug_mechanisms"),
        tables.read(spark, base, "disease_terms"),
        tables.read(spark, base, "curated_records").select("probes.chemblId"),
    )


def drug_descriptions(spark: SparkSession, base: str) -> DataFrame:
    """One generated sentence per drug of the index."""
    return drug_index(spark, base).select("id", "description")


def drug_mechanisms_index(spark: SparkSession, base: str) -> DataFrame:
    """Mechanisms of action with merged references and the gene ids that exist in the gene index."""
    merged = merge_mechanism_references(tables.read(spark, base, "drug_mechanisms"))
    genes = tables.read(spark, base, "gene_targets").select(F.col("id").alias("targetId"))
    keys = ["mechanismOfAction", "actionType", "targetName", "targetType", "chemblIds", "targets"]
    keyed = merged.withColumn("_row", F.xxhash64(*[F.to_json(F.struct(*keys))]))
    known = (
        keyed.select("_row", F.explode("targets").alias("targetId"))
        .join(genes, "targetId", "left_semi")
        .groupBy("_row")
        .agg(F.array_sort(F.collect_set("targetId")).alias("knownTargets"))
    )
    return keyed.join(known, "_row", "left").select(
        *keys, "references", F.coalesce("knownTargets", F.array().cast("array<string>")).alias("knownTargets")
    ).where(F.col("mechanismOfAction").isNotNull() & (F.size("chemblIds") > 0))
