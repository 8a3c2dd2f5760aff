"""Views of variants: those that change a protein, and those in credible sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.functions.columns import H1000
from evidentia.functions.text import amino_acid_change, intersect_or_fallback, sort_by_length
from evidentia.operators.quality import split_valid
from evidentia.operators.reshape import top_or_above
from evidentia.plans.burden_evidence import provider_set
from evidentia.plans.evidence import validate_all
from evidentia.plans.genotypes import pharmacogenetics
from evidentia.plans.ontology import area_terms, closure_from, therapeutic_areas_from
from evidentia.plans.profiles import PROFILES
from evidentia.plans.variants import variant_parts
from evidentia.session import work_path
from evidentia.sources.writers import TSV_OPTIONS, write_sorted_tsv

# Providers whose evidence names a variant directly.
VARIANT_SOURCES = ("eva", "eva_somatic", "uniprot_variants")
GWAS = "gwas_credible_sets"
QTL = "mol_qtl"
GENOTYPES = "clinpgx"

# Display names of the sources that support a variant.
SOURCE_NAMES = {
    "eva": "ClinVar",
    "eva_somatic": "ClinVar-somatic",
    "uniprot_variants": "UniProt Variants",
    QTL: "molQTL",
    GWAS: "GWAS credible sets",
}


def coding_changes(variants: DataFrame) -> DataFrame:
    """One row per variant and transcript consequence that changes an amino acid."""
    change = amino_acid_change("c.aminoAcidChange")
    return (
        variants.select("variantId", F.explode("transcriptConsequences").alias("c"))
        .where("c.aminoAcidChange is not null")
        .select(
            "variantId",
            "c.targetId",
            "c.variantFunctionalConsequenceIds",
            sort_by_length("c.uniprotAccessions").alias("uniprotAccessions"),
            change["reference"].alias("referenceAminoAcid"),
            change["position"].alias("aminoAcidPosition"),
            change["alternate"].alias("alternateAminoAcid"),
        )
    )


def variant_support(evidence: DataFrame, credible_sets: DataFrame, studies: DataFrame, genotypes: DataFrame) -> DataFrame:
    """(variantId, datasourceId, evidenceId, diseaseId, score) of everything that speaks for a variant.

    A GWAS locus supports all its variants with its best score for a disease.
    """
    columns = ["variantId", "datasourceId", "evidenceId", "diseaseId", "score"]
    named = evidence.where(F.col("datasourceId").isin(*VARIANT_SOURCES)).withColumnRenamed("id", "evidenceId")
    loci = credible_sets.select("studyLocusId", "studyId", F.explode(F.array_distinct("locus.variantId")).alias("variantId"))
    gwas = (
        evidence.where((F.col("datasourceId") == GWAS) & F.col("score").isNotNull())
        .groupBy("studyLocusId", "diseaseId")
        .agg(F.max("score").alias("score"))
        .join(loci, "studyLocusId")
        .withColumns({"datasourceId": F.lit(GWAS), "evidenceId": F.col("studyLocusId")})
    )
    traits = studies.where("studyType != 'gwas'").select("studyId")
    none = {"diseaseId": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}
    qtl = loci.join(traits, "studyId").withColumns({"datasourceId": F.lit(QTL), "evidenceId": F.col("studyLocusId"), **none})
    drugs = genotypes.withColumns({"datasourceId": F.lit(GENOTYPES), "evidenceId": F.col("annotationId").cast("string"), **none})
    return reduce(DataFrame.unionByName, (part.select(*columns) for part in (named, gwas, qtl, drugs))).where("variantId is not null")


def coding_variant_view(changes: DataFrame, support: DataFrame, areas: DataFrame, genes: DataFrame) -> DataFrame:
    """Protein-changing variants with any support: diseases (strongest first), their areas, and counts per source.

    Diseases rank by the discounted sum of their scores, ties by id. Evidence
    that scores 0 names no disease, and a variant with no other has no sources.
    """
    support = support.join(changes.select("variantId").distinct(), "variantId", "left_semi")
    ranked = Window.partitionBy("variantId", "diseaseId").orderBy(F.col("score").desc())
    strengths = (
        support.where("diseaseId is not null and score > 0")
        .withColumn("rank", F.row_number().over(ranked))
        .groupBy("variantId", "diseaseId")
        .agg((F.sum(F.col("score") / F.col("rank") / F.col("rank")) / H1000).alias("strength"))
        .join(areas.withColumnRenamed("id", "diseaseId"), "diseaseId", "left")
        .groupBy("variantId")
        .agg(
            F.array_sort(F.collect_list(F.struct((-F.col("strength")).alias("order"), "diseaseId")))["diseaseId"].alias("diseases"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("therapeuticAreas")))).alias("therapeuticAreas"),
        )
    )
    names = F.create_map(*(F.lit(x) for pair in SOURCE_NAMES.items() for x in pair))
    source = F.struct("datasourceCount", "datasourceId", F.coalesce(F.try_element_at(names, "datasourceId"), "datasourceId").alias("datasourceNiceName"))
    sources = (
        support.groupBy("variantId", "datasourceId")
        .agg(F.count_distinct("evidenceId").alias("datasourceCount"), F.bool_or(F.coalesce(F.col("score") != 0, F.lit(True))).alias("counts"))
        .groupBy("variantId")
        .agg(F.array_sort(F.collect_list(source)).alias("datasources"), F.bool_or("counts").alias("counts"))
        .select("variantId", F.when(F.col("counts"), F.col("datasources")).otherwise(F.array()).alias("datasources"))
    )
    reviewed = F.transform(F.filter("proteinIds", lambda p: p["source"] == "uniprot_swissprot"), lambda p: p["id"])
    proteins = genes.select(F.col("id").alias("targetId"), reviewed.alias("_reviewed")).where(F.size("_reviewed") > 0)
    empty = F.array().cast("array<string>")
    return (
        changes.join(sources, "variantId")
        .join(strengths, "variantId", "left")
        .join(proteins, "targetId", "left")
        .withColumns(
            {
                "diseases": F.coalesce("diseases", empty),
                "therapeuticAreas": F.coalesce("therapeuticAreas", empty),
                "uniprotAccessions": intersect_or_fallback("_reviewed", "uniprotAccessions"),
            }
        )
        .drop("_reviewed")
    )


def annotation_rows(credible_sets: DataFrame, gene_scores: DataFrame, studies: DataFrame, biosamples: DataFrame) -> DataFrame:
    """One row per credible-set variant and likely gene, with its study.

    Likely genes lead their locus or score at least 0.5. Variants without a
    position, or on a chromosome with a name of three or more letters, go.
    """
    likely = top_or_above(gene_scores, ["studyLocusId"], "score", 0.5).select(
        "studyLocusId", F.col("geneId").alias("gwasGeneId"), F.col("score").alias("gwasLocusToGeneScore")
    )
    described = (
        studies.join(biosamples.distinct(), "biosampleId", "left")
        .select(
            "studyId",
            "studyType",
            F.when(F.size("diseaseIds") > 0, F.concat_ws("|", "diseaseIds")).alias("gwasDiseases"),
            F.col("geneId").alias("qtlGeneId"),
            F.col("biosampleName").alias("qtlBiosampleName"),
        )
    )
    tags = credible_sets.select("studyLocusId", "studyId", "finemappingMethod", F.col("variantId").alias("_lead"), F.inline("locus"))
    return (
        tags.join(likely, "studyLocusId", "left")
        .join(described, "studyId", "left")
        .select(
            *(c.alias(n) for n, c in variant_parts("variantId").items()),
            "variantId",
            "studyId",
            "studyType",
            "studyLocusId",
            "pValueMantissa",
            "pValueExponent",
            "beta",
            "is95CredibleSet",
            "is99CredibleSet",
            "posteriorProbability",
            "finemappingMethod",
            (F.col("variantId") == F.col("_lead")).alias("isLead"),
            "gwasGeneId",
            "gwasLocusToGeneScore",
            "gwasDiseases",
            "qtlGeneId",
            "qtlBiosampleName",
        )
        .where("position is not null and length(chromosome) < 3")
    )


def coding_variants(spark: SparkSession, base: str) -> DataFrame:
    """Protein-changing variants with ranked diseases, areas and counts per source."""
    terms, genes = (tables.read(spark, base, t) for t in ("disease_terms", "gene_targets"))
    raw = tables.read(spark, base, "evidence_raw").drop("textMiningSentences")
    sources = [s for s in (*VARIANT_SOURCES, GWAS) if s in PROFILES]
    evidence, _ = split_valid(validate_all(raw, genes, terms, tables.read(spark, base, "literature_index"), sources))
    support = variant_support(
        evidence,
        provider_set(spark, base, "study_results", "credible_sets"),
        provider_set(spark, base, "biology_records", "studies"),
        pharmacogenetics(spark, base),
    )
    path = work_path(spark, "variant-support")
    support.write.parquet(path)
    areas = therapeutic_areas_from(terms, closure_from(terms, tables.read(spark, base, "disease_edges"), area_terms(terms)))
    return coding_variant_view(coding_changes(provider_set(spark, base, "biology_records", "variant_index")), spark.read.parquet(path), areas, genes)


def write_variant_annotations(rows: DataFrame, folder: str) -> None:
    """Write all rows, those of GWAS and those of other studies as sorted TSV under ``folder``, each with a header file."""
    order = [F.col("chromosome"), F.col("position")]
    for name, kept in (("all", rows), ("gwas", rows.where("studyType = 'gwas'")), ("qtl", rows.where("studyType != 'gwas'"))):
        write_sorted_tsv(kept, order, f"{folder}/{name}", f"{folder}/{name}-header")


def variant_annotation_view(spark: SparkSession, base: str) -> DataFrame:
    """The variant annotations, written to the work folder as sorted TSV and read back."""
    rows = annotation_rows(
        *(provider_set(spark, base, "study_results", s) for s in ("credible_sets", "locus_gene_scores")),
        *(provider_set(spark, base, "biology_records", s) for s in ("studies", "biosamples")),
    )
    folder = work_path(spark, "variant-annotations")
    write_variant_annotations(rows, folder)
    return spark.read.schema(rows.schema).options(**TSV_OPTIONS).option("header", "false").csv(f"{folder}/all")
