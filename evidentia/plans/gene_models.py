"""Gene models: one row per gene with nested transcripts, exons and translations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Chromosomes whose genes are kept; scaffolds and patches are not.
CHROMOSOMES = [*(str(n) for n in range(1, 23)), "X", "Y", "MT"]

_PLACE = "id: string, seq_region_name: string, strand: int, start: bigint, `end`: bigint"
_PRODUCT = (
    f"{_PLACE}, name: string, biotype: string, description: string, SignalP: array<string>, `Uniprot/SPTREMBL`: array<string>, "
    "`Uniprot/SWISSPROT`: array<string>, Uniprot_isoform: array<string>, alphafold: array<string>"
)
DOCUMENT = (
    f"struct<genes: array<struct<{_PRODUCT}, transcripts: array<struct<{_PRODUCT}, "
    f"exons: array<struct<{_PLACE}>>, translations: array<struct<id: string>>>>>>>"
)


def _place(item: Column) -> list[Column]:
    return [item["id"].alias("id"), item["seq_region_name"].alias("chromosome"), item["strand"].alias("strand"), item["start"].alias("start"), item["end"].alias("end")]


def _product(item: Column) -> list[Column]:
    renamed = {
        "name": "approvedSymbol",
        "biotype": "biotype",
        "description": "description",
        "SignalP": "SignalP",
        "Uniprot/SPTREMBL": "uniprot_trembl",
        "Uniprot/SWISSPROT": "uniprot_swissprot",
        "Uniprot_isoform": "uniprot_isoform",
        "alphafold": "alphafold",
    }
    return [*_place(item), *(item[old].alias(new) for old, new in renamed.items())]


def _each(items: Column, fields: Callable[[Column], list[Column]]) -> Column:
    """``items`` reshaped by ``fields``; a missing list becomes an empty one."""
    return F.transform(F.coalesce(items, F.array()), lambda item: F.struct(*fields(item)))


def _transcript(item: Column) -> list[Column]:
    translations = _each(item["translations"], lambda t: [t["id"].alias("id")])
    return [*_product(item), _each(item["exons"], _place).alias("exons"), translations.alias("translations")]


def genes_of_documents(files: DataFrame, content: str = "content") -> DataFrame:
    """The genes of JSON documents (one a row), on full chromosomes only. Text that is no JSON document is an error."""
    document = F.from_json(content, DOCUMENT, {"mode": "FAILFAST"})
    gene = F.col("gene")
    return (
        files.where(F.col(content).isNotNull())
        .select(F.explode(document["genes"]).alias("gene"))
        .where(gene["seq_region_name"].isin(CHROMOSOMES))
        .select(*_product(gene), _each(gene["transcripts"], _transcript).alias("transcripts"))
    )


def gene_names(files: DataFrame, content: str = "content") -> DataFrame:
    """(id, name) of every gene in JSON documents (one a row), wherever it lies; a gene without id is left out."""
    document = F.from_json(content, "struct<genes: array<struct<id: string, name: string>>>", {"mode": "FAILFAST"})
    return files.where(F.col(content).isNotNull()).select(F.inline(document["genes"])).where("id is not null").distinct()


def gene_dictionary(spark: SparkSession, base: str) -> DataFrame:
    """Id and name of every gene in the delivered JSON documents."""
    return gene_names(spark.read.parquet(f"{base}/gene_files.parquet"))


def gene_models(spark: SparkSession, base: str) -> DataFrame:
    """Gene models of all delivered JSON documents."""
    return genes_of_documents(spark.read.parquet(f"{base}/gene_files.parquet"))
