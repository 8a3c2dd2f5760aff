"""Gene (target) annotations: cancer roles, search facets, a gene index and prioritisation features.

Every feature is a projection of one gene row (array functions over its
nested fields) or a join with a grouped table keyed by gene; the one
table-wide statistic (the constraint range) is a one-row aggregate joined
back, which keeps the plan lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.functions.columns import STAGE_SCORES, literal_map
from evidentia.operators.merge import merge_by_rank
from evidentia.plans.burden_evidence import provider_set
from evidentia.plans.cell_lines import mark_essential
from evidentia.plans.curated import chemical_probes
from evidentia.plans.evidence import cancer_roles, target_lookup
from evidentia.plans.gene_models import gene_models
from evidentia.plans.safety import target_safety

# Tractability modalities and the facet column each one fills.
TRACTABILITY_FACETS = {
    "SM": "facetTractabilitySmallmolecule",
    "AB": "facetTractabilityAntibody",
    "PR": "facetTractabilityProtac",
    "OC": "facetTractabilityOthermodalities",
}

# Tractability assessments read as binding evidence by the prioritisation features.
LIGAND_ASSESSMENT = "High-Quality Ligand"
POCKET_ASSESSMENT = "High-Quality Pocket"
BINDER_ASSESSMENT = "Small Molecule Binder"
# Role descriptions that name a cancer driver gene.
DRIVER_ROLES = ("TSG", "oncogene", "Oncogene", "oncogene,TSG", "TSG,oncogene", "fusion,oncogene", "oncogene,fusion")

# Taxonomy id of the mouse.
MOUSE = "10090"
# How far a gene's expression is confined to few tissues, from both kinds of annotation.
TISSUE_SPECIFICITY = {"Tissue enriched": 1.0, "Group enriched": 0.75, "Tissue enhanced": 0.5, "Low tissue specificity": -1.0}
TISSUE_DISTRIBUTION = {"Detected in single": 1.0, "Detected in some": 0.5, "Detected in many": 0.0, "Detected in all": -1.0}


def cancer_gene_roles(spark: SparkSession, base: str) -> DataFrame:
    """Each gene's cancer role from its hallmark descriptions: oncogene, tsg, bivalent or null."""
    return cancer_roles(tables.read(spark, base, "gene_targets"))


def class_facets(genes: DataFrame) -> DataFrame:
    """(targetId, facetClasses): per class id, its first- and second-level labels; null without any."""
    tc = F.filter("targetClass", lambda e: e["level"].isin("l1", "l2"))
    ids = F.array_sort(F.array_distinct(F.transform(tc, lambda e: e["id"])))

    def labels(i: F.Column) -> F.Column:
        entries = F.array_sort(F.transform(F.filter(tc, lambda e: e["id"] == i), lambda e: F.struct(e["level"], e["label"])))
        return F.transform(entries, lambda e: e["label"])

    facets = F.transform(
        ids, lambda i: F.struct(F.get(labels(i), 0).alias("l1"), F.get(labels(i), 1).alias("l2"))
    )
    return genes.select(
        F.col("id").alias("targetId"), F.when(F.size(tc) > 0, facets).alias("facetClasses")
    )


def target_class_facets(spark: SparkSession, base: str) -> DataFrame:
    """First- and second-level class labels per gene and class id."""
    return class_facets(tables.read(spark, base, "gene_targets"))


def tractability_facets_from(genes: DataFrame) -> DataFrame:
    """Per gene and modality, the ids of tractability entries that hold, in array order; null without data."""

    def holding(modality: str) -> F.Column:
        entries = F.filter("tractability", lambda t: (t["modality"] == modality) & F.coalesce(t["value"], F.lit(False)))
        return F.transform(entries, lambda t: t["id"])

    cols = [holding(m).alias(name) for m, name in TRACTABILITY_FACETS.items()]
    return genes.select(F.col("id").alias("targetId"), *cols)


def tractability_facets(spark: SparkSession, base: str) -> DataFrame:
    """Per gene, the tractability assessments that hold for each modality."""
    return tractability_facets_from(tables.read(spark, base, "gene_targets"))


def gene_descriptions(genes: DataFrame) -> DataFrame:
    """Naming, biotype, protein ids, cancer role, class and tractability facets of the gene table."""
    roles = cancer_roles(genes).withColumnRenamed("role", "cancerRole")
    facets = class_facets(genes).join(tractability_facets_from(genes), "targetId").join(roles, "targetId", "left")
    columns = ("id", "approvedSymbol", "approvedName", "biotype", "proteinIds", "hallmarks", "tractability", "targetClass")
    accessions = F.array_sort(F.array_distinct(F.transform("proteinIds", lambda p: p["id"]))).alias("proteinAccessions")
    return genes.select(*columns, accessions).join(facets.withColumnRenamed("targetId", "id"), "id", "left")


def gene_locations(models: DataFrame) -> DataFrame:
    """Place, transcripts and names of gene models, in the words of the index."""
    place = F.struct("chromosome", F.col("start").alias("start"), F.col("end").alias("end"), "strand").alias("genomicLocation")
    transcripts = F.array_sort(F.transform("transcripts", lambda t: t["id"])).alias("transcriptIds")
    return models.select("id", "approvedSymbol", "biotype", F.col("description").alias("approvedName"), place, transcripts)


def gene_constraints(annotations: DataFrame) -> DataFrame:
    """Locations in the cell, constraint rank, homologues, enabling package and tissues of annotated genes."""
    return annotations.select(
        "id", "subcellularLocations", F.col("lofRank").alias("constraintRank"), "homologues", "enablingPackage", "tissueSpecificity", "tissueDistribution"
    )


def _gathered(rows: DataFrame, gene: str, name: str) -> DataFrame:
    """(id, name): the distinct rows of each gene as one sorted list of structs."""
    item = F.struct(*(c for c in rows.columns if c != gene))
    return rows.groupBy(F.col(gene).alias("id")).agg(F.array_sort(F.collect_set(item)).alias(name))


def target_index(spark: SparkSession, base: str) -> DataFrame:
    """The gene index: every gene of the gene table or the gene models, with what all sources say of it.

    Where sources disagree, the gene table outranks the gene models; ``fieldSources`` names the winner.
    """
    genes = tables.read(spark, base, "gene_targets")
    aliases = target_lookup(genes).select("alias", F.col("targetId").alias("_gene")).distinct()

    def resolved(rows: DataFrame, name: str) -> DataFrame:
        return rows.join(aliases, F.col(name) == F.col("alias")).drop("alias", name)

    safety = target_safety(spark, base)
    by_id = safety.where("id is not null").withColumnRenamed("id", "_gene").drop("targetFromSourceId")
    by_symbol = resolved(safety.where("id is null").drop("id"), "targetFromSourceId")
    essential = mark_essential(genes, *(provider_set(spark, base, "cell_records", s) for s in ("essential_genes", "cell_line_matrices")))
    sources = {
        "gene table": gene_descriptions(genes),
        "gene models": gene_locations(gene_models(spark, base)),
        "annotations": gene_constraints(provider_set(spark, base, "biology_records", "gene_annotations")),
        "essential genes": essential.select("id", "isEssential"),
        "chemical probes": _gathered(resolved(chemical_probes(spark, base), "targetFromSourceId"), "_gene", "chemicalProbes"),
        "safety liabilities": _gathered(by_id.unionByName(by_symbol), "_gene", "safetyLiabilities"),
    }
    return merge_by_rank("id", sources, needed=("gene table", "gene models"))


def prioritisation_from(genes: DataFrame, mechanisms: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per gene with the prioritisation features the gene, mechanism and report tables support.

    Null means no information and differs from 0. Features: binding (ligand,
    pocket, small-molecule binder: 1 when an entry is true, else 0; null when none
    of the three is listed), cancer driver (-1 when the role is known), the best clinical stage
    score among the gene's drugs, and the number of tractability modalities.
    """
    tract = F.coalesce("tractability", F.array())

    listed = F.exists(tract, lambda t: t["id"].isin(LIGAND_ASSESSMENT, POCKET_ASSESSMENT, BINDER_ASSESSMENT))

    def assessed(name: str) -> F.Column:
        return F.when(listed, F.exists(tract, lambda t: (t["id"] == name) & F.coalesce(t["value"], F.lit(False))).cast("double"))

    driver = F.exists("hallmarks.attributes", lambda a: a["description"].isin(*DRIVER_ROLES))
    from evidentia.plans.clinical import best_stage_from, mechanism_pairs

    best = best_stage_from(reports).select(
        "drugId", F.try_element_at(literal_map(STAGE_SCORES), F.col("maximumClinicalStage")).alias("_stageScore")
    )
    gene_stage = (
        mechanism_pairs(mechanisms)
        .join(best, "drugId")
        .groupBy("targetId")
        .agg(F.max("_stageScore").alias("maxClinicalStage"))
    )
    base = genes.select(
        F.col("id").alias("targetId"),
        assessed(LIGAND_ASSESSMENT).alias("hasLigand"),
        assessed(POCKET_ASSESSMENT).alias("hasPocket"),
        assessed(BINDER_ASSESSMENT).alias("hasSmallMoleculeBinder"),
        F.when(F.col("tractability").isNotNull(), F.size(F.array_distinct(F.transform(
            F.filter(tract, lambda t: F.coalesce(t["value"], F.lit(False))), lambda t: t["modality"]
        )))).cast("double").alias("tractableModalities"),
        F.when(driver, F.lit(-1.0)).alias("isCancerDriverGene"),
    )
    return (
        base.join(gene_stage, "targetId", "left")
        .select(
            "targetId",
            "hasLigand",
            "hasPocket",
            "hasSmallMoleculeBinder",
            "isCancerDriverGene",
            "maxClinicalStage",
            "tractableModalities",
        )
    )


def _scaled_identity(homologues: F.Column, least: float, sign: int) -> F.Column:
    """The best identity percentage, scaled from ``least`` to 100 onto 0 to ``sign``; null without homologues."""
    best = F.array_max(F.transform(homologues, lambda h: h["queryPercentageIdentity"]))
    return F.when(best < least, 0.0).otherwise(sign * (best - least) / (100 - least))


def annotation_features(annotations: DataFrame) -> DataFrame:
    """Features of each annotated gene's location, constraint, homologues, enabling package and tissues.

    Locations by antibody staining decide; curated ones count only without them.
    The constraint rank is scaled over all genes onto -1 to 1. Null means no information.
    """
    places = F.coalesce("subcellularLocations", F.array())
    stained = F.filter(places, lambda p: p["source"].startswith("HPA"))
    decisive = F.when(F.size(stained) > 0, stained).otherwise(places)

    def located(name: str) -> F.Column:
        return F.when(F.size(places) > 0, F.exists(decisive, lambda p: p["location"] == name).cast("double"))

    paralogues = F.filter("homologues", lambda h: h["homologyType"].contains("paralog"))
    mouse = F.filter("homologues", lambda h: (h["speciesId"] == MOUSE) & h["homologyType"].startswith("ortholog"))
    span = annotations.agg(F.min("lofRank").alias("_least"), F.max("lofRank").alias("_most"))
    return annotations.crossJoin(F.broadcast(span)).select(
        F.col("id").alias("targetId"),
        located("Cell membrane").alias("isInMembrane"),
        located("Secreted").alias("isSecreted"),
        (2 * F.try_divide(F.col("lofRank") - F.col("_least"), F.col("_most") - F.col("_least")) - 1).alias("geneticConstraint"),
        _scaled_identity(paralogues, 60, -1).alias("paralogMaxIdentityPercentage"),
        _scaled_identity(mouse, 80, 1).alias("mouseOrthologMaxIdentityPercentage"),
        F.when(F.col("enablingPackage").isNotNull(), 1.0).alias("hasTEP"),
        F.try_element_at(literal_map(TISSUE_SPECIFICITY), "tissueSpecificity").alias("tissueSpecificity"),
        F.try_element_at(literal_map(TISSUE_DISTRIBUTION), "tissueDistribution").alias("tissueDistribution"),
    ).distinct()


def target_prioritisation(spark: SparkSession, base: str) -> DataFrame:
    """Per gene prioritisation features from its annotations, safety, probes, mechanisms and clinical stages."""
    genes = tables.read(spark, base, "gene_targets")
    unsafe = target_safety(spark, base).select(F.col("id").alias("targetId"), F.lit(-1.0).alias("hasSafetyEvent")).distinct()
    aliases = target_lookup(genes).select("alias", "targetId")
    probes = (
        chemical_probes(spark, base)
        .join(aliases, F.col("targetFromSourceId") == F.col("alias"))
        .groupBy("targetId")
        .agg(F.max(F.col("isHighQuality").cast("double")).alias("hasHighQualityChemicalProbes"))
    )
    features = prioritisation_from(genes, tables.read(spark, base, "drug_mechanisms"), tables.read(spark, base, "clinical_reports"))
    for more in (annotation_features(provider_set(spark, base, "biology_records", "gene_annotations")), unsafe, probes):
        features = features.join(more, "targetId", "left")
    return features
