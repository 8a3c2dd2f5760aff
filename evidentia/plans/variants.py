"""Variant identifiers: split into parts, and export genetic-association variants as sorted TSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.sources.writers import TSV_OPTIONS, write_sorted_tsv

EXPORT_COLUMNS = ["variantId", "chromosome", "position", "studyId", "studyLocusId", "targetFromSourceId"]


def variant_parts(variant_id: str | Column) -> dict[str, Column]:
    """Chromosome, integer position (null when not an integer), reference and alternate allele of ``chr_pos_ref_alt``."""
    parts = F.split(F.col(variant_id) if isinstance(variant_id, str) else variant_id, "_")
    return {
        "chromosome": F.get(parts, 0),
        "position": F.get(parts, 1).try_cast("int"),
        "referenceAllele": F.get(parts, 2),
        "alternateAllele": F.get(parts, 3),
    }


def variant_id_parts(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct variant id of the raw evidence split into chromosome, position and alleles."""
    ids = tables.read(spark, base, "evidence_raw").select("variantId").where(F.col("variantId").isNotNull()).distinct()
    return ids.select("variantId", *[c.alias(n) for n, c in variant_parts("variantId").items()])


def export_rows(evidence: DataFrame) -> DataFrame:
    """GWAS evidence rows with a variant id, with its chromosome and position."""
    rows = evidence.where((F.col("datasourceId") == "gwas_credible_sets") & F.col("variantId").isNotNull())
    parts = variant_parts("variantId")
    return rows.select(
        "variantId", parts["chromosome"].alias("chromosome"), parts["position"].alias("position"),
        "studyId", "studyLocusId", "targetFromSourceId",
    )


def write_variant_tsv(spark: SparkSession, base: str, data_path: str, header_path: str) -> tuple[str, str]:
    """Write the export as headerless TSV sorted by chromosome (as text) then position, and a header file."""
    rows = export_rows(tables.read(spark, base, "evidence_raw"))
    return write_sorted_tsv(rows, [F.col("chromosome").asc_nulls_first(), F.col("position").asc_nulls_first()], data_path, header_path)


def read_variant_tsv(spark: SparkSession, data_path: str) -> DataFrame:
    """Read the exported lines back with the export's types."""
    schema = "variantId STRING, chromosome STRING, position INT, studyId STRING, studyLocusId STRING, targetFromSourceId STRING"
    return spark.read.schema(schema).options(**TSV_OPTIONS).option("header", "false").csv(data_path)


def variant_tsv_export(spark: SparkSession, base: str) -> DataFrame:
    """The variant export written to the work folder and read back."""
    from evidentia.session import work_path

    root = work_path(spark, "variant-export")
    write_variant_tsv(spark, base, f"{root}/data", f"{root}/header")
    return read_variant_tsv(spark, f"{root}/data")
