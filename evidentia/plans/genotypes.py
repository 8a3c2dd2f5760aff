"""Genotype annotations: short phenotypes from their texts, variants, drugs and direct targets."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.functions.text import genotype_variant_ids
from evidentia.plans.burden_evidence import provider_set
from evidentia.plans.clinical import mechanism_pairs
from evidentia.plans.molecules import drug_name_lookup
from evidentia.plans.ontology import map_diseases

TEXT = "genotypeAnnotationText"

# Gives the short phrases of each text of a batch.
Extractor = Callable[[list[str]], list[list[str]]]


def phrase_extractor() -> Extractor:
    """Default extractor: the effect that a text states after ``may have``, up to its condition."""
    effect = re.compile(r"may have (.+?)(?: when | as compared | compared |[,.;]|$)")
    return lambda texts: [[p.strip() for p in effect.findall(t)] for t in texts]


def extract_phrases(texts: DataFrame, cache: DataFrame, extractor_factory: Callable[[], Extractor], batch_size: int = 32) -> DataFrame:
    """``cache`` plus a row for each distinct text of ``texts`` that it lacks.

    Only those texts reach the extractor, which is built once a task. Write the
    result to keep it as the next run's cache.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extractor = extractor_factory()
        for batch in batches:
            found = batch[TEXT].tolist()
            phrases = [p for i in range(0, len(found), batch_size) for p in extractor(found[i : i + batch_size])]
            yield pd.DataFrame({TEXT: found, "phenotypeText": phrases})

    stored = cache.select(TEXT, "phenotypeText").dropDuplicates([TEXT])
    missing = texts.select(TEXT).where(F.col(TEXT).isNotNull()).distinct().join(stored, TEXT, "left_anti")
    return stored.unionByName(missing.mapInPandas(extract, f"{TEXT} string, phenotypeText array<string>"))


def annotated_genotypes(annotations: DataFrame, phrases: DataFrame, terms: DataFrame, molecules: DataFrame, mechanisms: DataFrame) -> DataFrame:
    """A row per annotation, phenotype phrase, matching disease term and variant.

    Drugs that act on the annotated gene and other drugs stand in separate rows,
    told apart by ``isDirectTarget``. Annotations without drugs go.
    """
    annotations = annotations.distinct()
    targets = mechanism_pairs(mechanisms).select("drugId", F.col("targetId").alias("_target")).distinct()
    named = annotations.select("annotationId", "targetFromSourceId", F.explode("drugs.drugFromSource").alias("drug"))
    names = drug_name_lookup(molecules)
    drugs = (
        named.withColumn("name", F.lower("drug"))
        .join(names, "name", "left")
        .join(targets.withColumnRenamed("_target", "targetFromSourceId").withColumn("_direct", F.lit(True)), ["drugId", "targetFromSourceId"], "left")
        .groupBy("annotationId", F.coalesce("_direct", F.lit(False)).alias("isDirectTarget"))
        .agg(F.array_sort(F.collect_set(F.struct(F.col("name").alias("drugFromSource"), "drugId"))).alias("drugs"))
    )
    short = phrases.select(TEXT, F.explode("phenotypeText").alias("phenotypeText")).distinct()
    coded = map_diseases(short, terms, "phenotypeText").withColumnRenamed("diseaseFromSourceMappedId", "phenotypeFromSourceId")
    return (
        annotations.drop("drugs")
        .withColumn("variantId", F.explode_outer(genotype_variant_ids("genotypeId")))
        .join(coded, TEXT, "left")
        .join(drugs, "annotationId")
    )


def _phrases(spark: SparkSession, base: str) -> DataFrame:
    texts, cache = (provider_set(spark, base, "biology_records", s) for s in ("genotype_annotations", "genotype_phenotypes"))
    return extract_phrases(texts, cache, phrase_extractor)


def phenotype_text_extraction(spark: SparkSession, base: str) -> DataFrame:
    """Every annotation text with its phenotype phrases, one row per phrase; null where none is found."""
    return _phrases(spark, base).select(TEXT, F.explode_outer("phenotypeText").alias("phenotypeText"))


def pharmacogenetics(spark: SparkSession, base: str) -> DataFrame:
    """Genotype annotations with phenotypes, variants, drug ids and a direct-target flag."""
    lookups = (tables.read(spark, base, t) for t in ("disease_terms", "molecules", "drug_mechanisms"))
    return annotated_genotypes(provider_set(spark, base, "biology_records", "genotype_annotations"), _phrases(spark, base), *lookups)
