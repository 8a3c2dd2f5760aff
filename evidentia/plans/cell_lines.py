"""Gene essentiality and screen evidence from cancer cell lines and partner screens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.operators.rules import first_broken, write_passing
from evidentia.plans.burden_evidence import provider_set
from evidentia.session import work_path

# The paper behind the priority scores, by PubMed id.
PRIORITY_PAPER = "38215750"
STATISTICS = ("neg_p_value", "neg_fdr", "pos_p_value", "pos_fdr")


def _symbol(gene: str) -> Column:
    return F.substring_index(gene, " ", 1)


def essentiality(matrices: DataFrame, models: DataFrame, tissues: DataFrame, essentials: DataFrame, only_essential: bool = False) -> DataFrame:
    """One row per gene with its screens nested by tissue.

    The four matrices meet in one grouping by gene and cell line. Pairs without a
    gene effect go, a damaging mutation outranks a hotspot, and a cell line
    without a mapped tissue falls under ``other``.
    """
    cells = matrices.select("modelId", "matrix", F.inline("values"))

    def measured(name: str) -> Column:
        return F.max(F.when(F.col("matrix") == name, F.col("value")))

    values = (
        cells.groupBy(F.col("modelId").alias("depmapId"), _symbol("gene").alias("targetSymbol"))
        .agg(
            measured("geneEffect").cast("float").alias("geneEffect"),
            measured("expression").cast("float").alias("expression"),
            F.when(measured("damagingMutation") > 0, "damaging").when(measured("hotspotMutation") > 0, "hotspot").alias("mutation"),
        )
        .where("geneEffect is not null")
    )
    lines = models.select(
        F.col("modelId").alias("depmapId"),
        F.coalesce("cellLineName", "ccleName", F.concat("primaryDisease", F.lit(" cells"))).alias("cellLineName"),
        F.col("sangerModelId").alias("diseaseCellLineId"),
        F.col("primaryDisease").alias("diseaseFromSource"),
        F.lower("lineage").alias("tissueFromSource"),
    ).distinct()
    flags = essentials.select(_symbol("gene").alias("targetSymbol"), F.lit(True).alias("isEssential")).distinct()
    screen = F.struct("depmapId", "cellLineName", "diseaseFromSource", "diseaseCellLineId", "mutation", "geneEffect", "expression")
    rows = (
        values.join(flags, "targetSymbol", "inner" if only_essential else "left")
        .join(lines, "depmapId", "left")
        .join(tissues.distinct(), "tissueFromSource", "left")
        .withColumns({"isEssential": F.coalesce("isEssential", F.lit(False)), "tissueName": F.coalesce("tissueName", F.lit("other"))})
    )
    by_tissue = rows.groupBy("targetSymbol", "isEssential", "tissueId", "tissueName").agg(F.array_sort(F.collect_set(screen)).alias("screens"))
    return by_tissue.groupBy("targetSymbol", "isEssential").agg(
        F.array_sort(F.collect_list(F.struct("tissueId", "tissueName", "screens"))).alias("depMapEssentiality")
    )


def dependency_evidence(scores: DataFrame, models: DataFrame, tissues: DataFrame) -> DataFrame:
    """Priority scores of single cancer types, each with the type's cell lines and their tissues."""
    line = F.struct(F.col("tissueName").alias("tissue"), F.col("cellLineName").alias("name"), F.col("sangerModelId").alias("id"), "tissueId")
    lines = (
        models.withColumn("tissueFromSource", F.lower("lineage"))
        .join(tissues, "tissueFromSource", "left")
        .groupBy(F.lower("cancerType").alias("_type"))
        .agg(F.array_sort(F.collect_set(line)).alias("diseaseCellLines"))
    )
    return (
        scores.withColumn("_type", F.lower("cancerType"))
        .where("_type != 'pancancer'")
        .join(lines, "_type", "left")
        .select(
            F.lit("crispr").alias("datasourceId"),
            F.lit("affected_pathway").alias("datatypeId"),
            F.col("targetSymbol").alias("targetFromSource"),
            F.col("targetId").alias("targetFromSourceId"),
            F.col("diseaseName").alias("diseaseFromSource"),
            F.col("diseaseId").alias("diseaseFromSourceMappedId"),
            F.col("priority").alias("resourceScore"),
            F.array(F.lit(PRIORITY_PAPER)).alias("literature"),
            "diseaseCellLines",
        )
    )


def study_rules(project_prefix: str) -> dict[str, Column]:
    """What makes a row of the study sheet unusable, in the order in which it is checked."""
    return {
        "missing study id": F.col("studyId").isNull(),
        "missing disease": F.col("diseases").isNull(),
        "missing data file": F.col("dataFile").isNull(),
        "invalid project": ~F.coalesce(F.col("projectId").startswith(project_prefix), F.lit(False)),
    }


def valid_studies(studies: DataFrame, project_prefix: str) -> DataFrame:
    """Study-sheet rows with an id, diseases, a data file and a project of the partnership."""
    return studies.where(first_broken(study_rules(project_prefix)).isNull()).distinct()


def mark_essential(genes: DataFrame, essentials: DataFrame, matrices: DataFrame) -> DataFrame:
    """(id, approvedSymbol, isEssential): true for listed genes with a measured effect in some cell line, else null."""
    symbol = F.substring_index("gene", " (", 1).alias("approvedSymbol")
    measured = matrices.where("matrix = 'geneEffect'").select(F.inline("values")).where("value is not null").select(symbol).distinct()
    marked = essentials.select(symbol).distinct().join(measured, "approvedSymbol", "left_semi").withColumn("isEssential", F.lit(True))
    return genes.join(marked, "approvedSymbol", "left").select("id", "approvedSymbol", "isEssential")


def screen_hits(results: DataFrame, studies: DataFrame, file: str) -> DataFrame:
    """Hits of the result files that column ``file`` of ``studies`` names, once per study row and guide.

    The least of the study's chosen statistics must lie under its threshold;
    that statistic tells the tail of the distribution and the fold change.
    """
    by_name = F.create_map(*(x for s in STATISTICS for x in (F.lit(s), F.struct(F.col(s).alias("score"), F.lit(s[:3]).alias("side")))))
    chosen = F.transform(F.split("filterColumn", ","), lambda c: F.try_element_at(by_name, F.trim(c)))
    best = F.array_min(F.filter(chosen, lambda s: s["score"].isNotNull()))
    rows = studies.select("studyId", F.col("dataFile").alias("replicate"), F.col(file).alias("_file"), "filterColumn", "threshold").distinct()
    upper = F.col("best.side") == "pos"
    return (
        rows.join(results, rows["_file"] == results["dataFile"])
        .withColumn("best", best)
        .where("best.score < threshold")
        .select(
            "studyId",
            "replicate",
            F.substring_index("id", "_", 1).alias("targetFromSourceId"),
            F.col("best.score").alias("resourceScore"),
            F.when(upper, F.col("pos_lfc")).otherwise(F.col("neg_lfc")).alias("log2FoldChangeValue"),
            F.when(upper, "upper tail").otherwise("lower tail").alias("statisticalTestTail"),
        )
    )


def replicated_screen_evidence(studies: DataFrame, results: DataFrame, project_prefix: str) -> DataFrame:
    """Genes that hit in every replicate of a study and in none of its controls, one row per disease.

    The replicate with the lowest score gives the row its values.
    """
    sheet = valid_studies(studies, project_prefix)
    controls = screen_hits(results, sheet, "controlDataset").select("studyId", "replicate", "targetFromSourceId").distinct()
    hits = screen_hits(results, sheet, "dataFile").join(controls, ["studyId", "replicate", "targetFromSourceId"], "left_anti")
    lowest = F.min(F.struct("resourceScore", "statisticalTestTail", "log2FoldChangeValue"))
    shared = hits.groupBy("studyId", "targetFromSourceId").agg(F.count_distinct("replicate").alias("_hits"), lowest.alias("_best"))
    described = sheet.groupBy("studyId").agg(
        F.count_distinct("dataFile").alias("_replicates"),
        F.min(F.struct("projectId", "contrast", "cellType", "diseases")).alias("_study"),
    )
    return (
        shared.join(described, "studyId")
        .where("_hits = _replicates")
        .select(
            F.lit("ot_crispr").alias("datasourceId"),
            F.lit("ot_partner").alias("datatypeId"),
            "_study.projectId",
            "studyId",
            "_study.contrast",
            "_study.cellType",
            F.explode(F.array_distinct(F.split(F.ltrim("_study.diseases"), r"\|"))).alias("diseaseFromSourceMappedId"),
            "targetFromSourceId",
            "_best.*",
        )
    )


def partner_study_checks(spark: SparkSession, base: str) -> DataFrame:
    """What each rule drops from the partner screens' study sheet; the rows that pass are written to the work folder."""
    sheet = provider_set(spark, base, "cell_records", "partner_studies")
    return write_passing(sheet, study_rules("PRJ"), "studyId", work_path(spark, "partner-studies"))


def target_essentiality(spark: SparkSession, base: str) -> DataFrame:
    """The gene index with a mark on genes that cells need to survive."""
    sets = (provider_set(spark, base, "cell_records", s) for s in ("essential_genes", "cell_line_matrices"))
    return mark_essential(tables.read(spark, base, "gene_targets"), *sets)


def gene_essentiality(spark: SparkSession, base: str) -> DataFrame:
    """Gene effect, expression and mutations of every gene, nested by tissue."""
    return essentiality(*(provider_set(spark, base, "cell_records", s) for s in ("cell_line_matrices", "cell_models", "tissue_mapping", "essential_genes")))


def evidence_dependency(spark: SparkSession, base: str) -> DataFrame:
    """Evidence from the priority of a gene in a cancer type's cell lines."""
    return dependency_evidence(*(provider_set(spark, base, "cell_records", s) for s in ("dependency_scores", "cell_models", "tissue_mapping")))


def evidence_replicated_screens(spark: SparkSession, base: str) -> DataFrame:
    """Evidence from partner screens, where all replicates agree."""
    return replicated_screen_evidence(*(provider_set(spark, base, "cell_records", s) for s in ("partner_studies", "partner_screen_results")), "PRJ")
