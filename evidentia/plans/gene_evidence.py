"""Gene-disease evidence from gene panels, cancer driver catalogues and public CRISPR screens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.functions.text import most_severe_term
from evidentia.operators.quality import QC
from evidentia.plans.burden_evidence import provider_set
from evidentia.plans.evidence import validate_evidence, write_split
from evidentia.plans.profiles import GENE_PANELS

# Variant consequences of gene panels with their sequence ontology codes, mildest first.
PANEL_CONSEQUENCES = {
    "uncertain": "SO_0002220",
    "cis-regulatory or promotor mutation": "SO_0001566",
    "5_prime or 3_prime UTR mutation": "SO_0001622",
    "increased gene product level": "SO_0002315",
    "decreased gene product level": "SO_0002316",
    "altered gene product structure": "SO_0002318",
    "absent gene product": "SO_0002317",
}

# PubMed ids of the papers that driver cohorts cite by DOI.
COHORT_PAPERS = {
    "10.1038/ng.2529": "23334666",
    "10.1038/s41588-023-01321-1": "36928603",
    "10.1038/ng.3940": "28825729",
    "10.1101/162784": "32025007",
    "10.1172/JCI128227": "31483290",
    "10.1038/s41591-019-0582-4": "31570822",
    "10.1002/hep.27198": "24798001",
    "10.1038/ng.3520": "26928227",
    "10.1038/s41588-018-0078-z": "29610475",
}


def gene_panel_evidence(panels: DataFrame) -> DataFrame:
    """One row per panel entry; the disease id is the ontology's, else the OMIM number."""
    omim = F.when(~F.col("diseaseMim").contains("No disease mim"), F.concat(F.lit("OMIM:"), "diseaseMim"))
    disease = F.coalesce("diseaseMondo", omim)
    ranks = {term: (rank, code) for rank, (term, code) in enumerate(PANEL_CONSEQUENCES.items())}
    return panels.select(
        F.lit("gene2phenotype").alias("datasourceId"),
        F.lit("genetic_literature").alias("datatypeId"),
        F.col("geneSymbol").alias("targetFromSourceId"),
        F.regexp_replace("diseaseName", ".+-related ", "").alias("diseaseFromSource"),
        disease.alias("diseaseFromSourceId"),
        F.translate(disease, ":", "_").alias("diseaseFromSourceMappedId"),
        F.when(F.col("allelicRequirement").isNotNull(), F.array("allelicRequirement")).alias("allelicRequirements"),
        "confidence",
        most_severe_term("variantConsequence", ranks).alias("variantFunctionalConsequenceId"),
        F.transform(F.split("publications", ";"), lambda p: F.trim(p)).alias("literature"),
        F.col("panel").alias("studyId"),
    )


def _cited(reference: str) -> Column:
    """The paper after the first colon of a citation, by PubMed id where known; web pages are no papers."""
    paper = F.trim(F.get(F.split(reference, ":"), 1))
    known = F.create_map(*(F.lit(x) for pair in COHORT_PAPERS.items() for x in pair))
    paper = F.coalesce(F.try_element_at(known, paper), paper)
    return F.when(~F.col(reference).startswith("WEB") & paper.isNotNull(), F.array(paper))


def cancer_driver_evidence(genes: DataFrame, cohorts: DataFrame, cancers: DataFrame) -> DataFrame:
    """Driver genes with their cohort and mapped disease, scored by the combined q-value."""
    effect = F.when(F.col("role") == "Act", "SO_0002053").when(F.col("role") == "LoF", "SO_0002054")
    samples = F.struct(
        effect.alias("functionalConsequenceId"),
        F.col("samples").alias("numberSamplesTested"),
        F.col("samples").alias("numberMutatedSamples"),
    )
    diseases = cancers.select(F.col("acronym").alias("cancer"), F.trim("diseaseId").alias("diseaseFromSourceMappedId")).distinct()
    return (
        genes.join(cohorts.distinct(), "cohort")
        .join(diseases, "cancer", "left")
        .select(
            F.lit("intogen").alias("datasourceId"),
            F.lit("somatic_mutation").alias("datatypeId"),
            F.col("symbol").alias("targetFromSourceId"),
            F.col("cancerName").alias("diseaseFromSource"),
            "diseaseFromSourceMappedId",
            F.col("cohort").alias("cohortId"),
            F.col("cohortNick").alias("cohortShortName"),
            F.col("cohortName").alias("cohortDescription"),
            F.split("methods", ",").alias("significantDriverMethods"),
            F.array(samples).alias("mutatedSamples"),
            F.col("qvalueCombination").alias("resourceScore"),
            _cited("reference").alias("literature"),
        )
    )


def public_screen_evidence(results: DataFrame, studies: DataFrame, diseases: DataFrame) -> DataFrame:
    """Hits of screens that have a disease mapping, one row per gene and disease."""
    tail = F.when(F.col("hitClass") == "Positive Hit", "upper tail").when(F.col("hitClass") == "Negative Hit", "lower tail")
    hits = results.select(
        "studyId",
        F.col("gene").alias("targetFromSourceId"),
        F.col("pValue").alias("resourceScore"),
        F.col("phenotype").alias("log2FoldChangeValue"),
        tail.alias("statisticalTestTail"),
    ).where(F.col("statisticalTestTail").isNotNull())
    mapped = studies.join(diseases.where(F.col("diseaseIds").isNotNull()), "studyId").select(
        "studyId",
        F.col("library").alias("crisprScreenLibrary"),
        "cellType",
        F.when(F.col("genotype") != "WT", F.col("genotype")).alias("geneticBackground"),
        F.coalesce("contrast", "phenotype").alias("contrast"),
        F.explode(F.split("diseaseIds", ", ")).alias("diseaseFromSourceMappedId"),
    )
    return (
        hits.distinct()
        .join(mapped.distinct(), "studyId")
        .select(
            F.lit("crispr_screen").alias("datasourceId"),
            F.lit("affected_pathway").alias("datatypeId"),
            F.lit("crispr_brain").alias("projectId"),
            "*",
        )
    )


def evidence_gene_panels(spark: SparkSession, base: str) -> DataFrame:
    """Gene-panel evidence with cleaned disease names and the most severe consequence."""
    return gene_panel_evidence(provider_set(spark, base, "curated_records", "gene_panels"))


def evidence_cancer_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Cancer driver genes joined to cohorts and disease mappings."""
    return cancer_driver_evidence(*(provider_set(spark, base, "curated_records", s) for s in ("driver_genes", "driver_cohorts", "cancer_types")))


def evidence_public_screens(spark: SparkSession, base: str) -> DataFrame:
    """Hits of public CRISPR screens, one row per gene and disease."""
    return public_screen_evidence(
        provider_set(spark, base, "study_results", "screen_results"),
        provider_set(spark, base, "cell_records", "screen_studies"),
        provider_set(spark, base, "cell_records", "screen_diseases"),
    )


def _validated_panels(spark: SparkSession, base: str) -> DataFrame:
    lookups = (tables.read(spark, base, t) for t in ("gene_targets", "disease_terms", "literature_index"))
    return validate_evidence(evidence_gene_panels(spark, base), *lookups, GENE_PANELS)


def validate_gene_panel_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Gene-panel evidence resolved, dated, scored by curated confidence and flagged."""
    return _validated_panels(spark, base).select(
        "id", "datasourceId", "targetId", "diseaseId", "score", "evidenceDate", "directionOnTarget", "directionOnTrait", QC
    )


def run_gene_panel_validation(spark: SparkSession, base: str, destination: str) -> tuple[str, str]:
    """Write the valid and the rejected gene-panel evidence; returns both paths."""
    return write_split(_validated_panels(spark, base), destination, GENE_PANELS.datasource_id)
