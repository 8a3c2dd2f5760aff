"""Homologous genes of each human gene, from pairs that are stored from one side only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HUMAN = "9606"


def homologues(pairs: DataFrame, species: str = HUMAN) -> DataFrame:
    """One row per gene of ``species`` and homologue, from ``pairs`` (geneId, speciesId, homologyGeneId, homologySpeciesId, homologyType, identity).

    A pair may name the gene first or second, and is read once, without a join. When both genes are of the
    species, the pair speaks for the first. Pairs whose partner has no id or species are left out.
    """
    first = F.struct("geneId", "speciesId")
    second = F.struct(F.col("homologyGeneId").alias("geneId"), F.col("homologySpeciesId").alias("speciesId"))
    sides = F.when(F.col("speciesId") == species, F.array(first, second)).when(F.col("homologySpeciesId") == species, F.array(second, first))
    return (
        pairs.withColumn("_sides", sides)
        .select(
            F.col("_sides")[0]["geneId"].alias("id"),
            F.col("_sides")[1]["speciesId"].alias("speciesId"),
            "homologyType",
            F.col("_sides")[1]["geneId"].alias("targetGeneId"),
            F.col("identity").alias("queryPercentageIdentity"),
        )
        .where("id is not null and speciesId is not null and targetGeneId is not null")
        .distinct()
    )
