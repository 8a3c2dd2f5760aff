"""Evidence validation: resolve, date, score, identify, flag and split.

For one provider profile, every raw evidence row becomes one row per matching
gene, with a resolved ``targetId`` and ``diseaseId``, a publication and
evidence date, a score from the profile's rule, directions, a content hash
``id`` and a sorted list of quality flags. Rows with an empty list are the
valid evidence; the others are the rejected evidence. Nothing is dropped.

Plan shape: the provider filter reaches the Parquet scan; gene and disease
lookups are reference-sized and joined by equality, so adaptive execution
broadcasts them when their measured size allows and shuffles otherwise, with
the rows of a frequent gene or disease dealt to many tasks; the
publication date is computed once per distinct literature list, not per row;
duplicates are collapsed before ranking (see
:func:`evidentia.operators.quality.flag_duplicates`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from evidentia import tables
from evidentia.functions.columns import add_flag, content_id, content_text, evidence_year, shorten_variant_id, short_id
from evidentia.functions.sql import register_score_functions
from evidentia.operators.lookup import join_lookup
from evidentia.operators.quality import COMPLEX, QC, flag_duplicates, split_valid
from evidentia.operators.schema import conform_schema, require_columns
from evidentia.plans.profiles import PROFILES, SCORED_SOURCES, SourceProfile

# Year of the release; undated evidence counts as the year after.
AS_OF_YEAR = 2026
UNDATED_YEAR = AS_OF_YEAR + 1

NO_TARGET = "No valid target"
NO_DISEASE = "No valid disease"
NO_SCORE = "No valid score"
BAD_BIOTYPE = "Invalid biotype"
UNKNOWN_SOURCE = "No rules for this data source"
DUPLICATED = "Duplicated"

TEXT_MINING_SENTENCE = T.StructType(
    [
        T.StructField("dEnd", T.LongType()),
        T.StructField("dStart", T.LongType()),
        T.StructField("section", T.StringType()),
        T.StructField("tEnd", T.LongType()),
        T.StructField("tStart", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

# The declared schema of a raw evidence delivery.
EVIDENCE_SCHEMA = T.StructType(
    [
        T.StructField("datasourceId", T.StringType()),
        T.StructField("datatypeId", T.StringType()),
        T.StructField("targetFromSourceId", T.StringType()),
        T.StructField("diseaseFromSourceMappedId", T.StringType()),
        T.StructField("diseaseFromSource", T.StringType()),
        T.StructField("resourceScore", T.DoubleType()),
        T.StructField("confidence", T.StringType()),
        T.StructField("literature", T.ArrayType(T.StringType())),
        T.StructField("studyId", T.StringType()),
        T.StructField("studyLocusId", T.StringType()),
        T.StructField("variantId", T.StringType()),
        T.StructField("pValueMantissa", T.DoubleType()),
        T.StructField("pValueExponent", T.LongType()),
        T.StructField("oddsRatio", T.DoubleType()),
        T.StructField("beta", T.DoubleType()),
        T.StructField("statisticalMethod", T.StringType()),
        T.StructField("ancestryId", T.StringType()),
        T.StructField("clinicalSignificances", T.ArrayType(T.StringType())),
        T.StructField("releaseDate", T.StringType()),
        T.StructField("curationDate", T.StringType()),
        T.StructField("textMiningSentences", T.ArrayType(TEXT_MINING_SENTENCE)),
    ]
)

REQUIRED_EVIDENCE_COLUMNS = ("datasourceId", "datatypeId", "targetFromSourceId", "diseaseFromSourceMappedId")

# Dates an evidence row may carry; the earliest present one is its evidence date.
DATE_COLUMNS = ("publicationDate", "curationDate", "releaseDate", "studyStartDate")

# Literature sources whose records date a publication.
DATING_SOURCES = ("MED", "PPR", "AGR")


# ---------------------------------------------------------------- lookups


def cancer_roles(genes: DataFrame) -> DataFrame:
    """(targetId, role): oncogene, tsg, bivalent or null, from the hallmark descriptions."""
    attrs = F.coalesce(F.col("hallmarks.attributes"), F.array())
    marks = F.transform(
        attrs,
        lambda a: F.when(
            F.lower(a["description"]).contains("oncogene") & F.lower(a["description"]).contains("tsg"), "bivalent"
        )
        .when(F.lower(a["description"]).contains("oncogene"), "oncogene")
        .when(F.lower(a["description"]).contains("tsg"), "tsg"),
    )

    def has(v: str):
        return F.array_contains(marks, v)

    role = (
        F.when(has("bivalent") | (has("oncogene") & has("tsg")), "bivalent")
        .when(has("oncogene"), "oncogene")
        .when(has("tsg"), "tsg")
    )
    return genes.select(F.col("id").alias("targetId"), role.alias("role"))


def target_lookup(genes: DataFrame) -> DataFrame:
    """(alias, targetId, biotype, targetRole): a gene's id, protein ids and symbol each name it."""
    base = genes.select("id", "approvedSymbol", "biotype", "proteinIds", "hallmarks")
    aliases = F.array_distinct(
        F.concat(
            F.array(F.col("id"), F.col("approvedSymbol")),
            F.coalesce(F.transform("proteinIds", lambda p: p["id"]), F.array().cast("array<string>")),
        )
    )
    roles = cancer_roles(base)
    return (
        base.select(F.explode(aliases).alias("alias"), F.col("id").alias("targetId"), "biotype")
        .where(F.col("alias").isNotNull())
        .distinct()
        .join(roles.withColumnRenamed("role", "targetRole"), "targetId", "left")
    )


def live_terms(terms: DataFrame) -> DataFrame:
    """Live ontology terms: type CLASS and not deprecated, with their short id as ``id``."""
    return terms.where(
        (F.col("type") == "CLASS") & ~F.coalesce(F.col("meta.deprecated"), F.lit(False))
    ).withColumn("iri", F.col("id")).withColumn("id", short_id("iri"))


def replacements(terms: DataFrame) -> DataFrame:
    """(id, replacementId): deprecated terms and the term they name through IAO_0100001, as short ids."""
    dep = terms.where(F.coalesce(F.col("meta.deprecated"), F.lit(False)))
    pv = dep.select(short_id("id").alias("id"), F.explode("meta.basicPropertyValues").alias("pv"))
    return (
        pv.where(F.col("pv.pred").endswith("IAO_0100001") & F.col("pv.val").isNotNull())
        .groupBy("id")
        .agg(F.min(short_id("pv.val")).alias("replacementId"))
    )


def disease_lookup(terms: DataFrame) -> DataFrame:
    """(alias, diseaseId): a live term names itself; a deprecated term names its live replacement."""
    live = live_terms(terms).select(F.col("id").alias("diseaseId"))
    own = live.select(F.col("diseaseId").alias("alias"), "diseaseId")
    moved = (
        replacements(terms)
        .join(live, F.col("replacementId") == F.col("diseaseId"))
        .select(F.col("id").alias("alias"), "diseaseId")
    )
    return own.unionByName(moved)


def publication_dates(literature: DataFrame) -> DataFrame:
    """(ref, publicationDate): earliest first publication date per pmid, id or pmcid."""
    dated = literature.where(F.col("source").isin(*DATING_SOURCES))
    refs = dated.select(
        F.explode(F.array_distinct(F.array("pmid", "id", "pmcid"))).alias("ref"), "firstPublicationDate"
    ).where(F.col("ref").isNotNull())
    return refs.groupBy("ref").agg(F.min("firstPublicationDate").alias("publicationDate"))


# ---------------------------------------------------------------- steps


def resolve_targets(ev: DataFrame, lut: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Left-join gene aliases; an ambiguous alias gives one row per gene. Flags unresolved rows."""
    out = join_lookup(ev, lut, "targetFromSourceId", "alias", counted)
    return out.withColumn(QC, add_flag(QC, F.col("targetId").isNull(), NO_TARGET))


def resolve_diseases(ev: DataFrame, lut: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """Left-join disease aliases (current or obsolete ids). Flags unresolved rows."""
    out = join_lookup(ev, lut, "diseaseFromSourceMappedId", "alias", counted)
    return out.withColumn(QC, add_flag(QC, F.col("diseaseId").isNull(), NO_DISEASE))


def resolve_publication_date(ev: DataFrame, dates: DataFrame) -> DataFrame:
    """Earliest publication date among each row's references (trimmed, upper-cased).

    Rows without references match no date. They are dealt by their other fields,
    as one shared key would bring them all into one task.
    """
    if "literature" not in ev.columns:
        return ev.withColumn("publicationDate", F.lit(None).cast("string"))
    fields = [f.name for f in ev.schema.fields if not isinstance(f.dataType, COMPLEX)]
    dealt = F.when(F.size("literature") > 0, F.xxhash64("literature"))
    lists = ev.select("literature").where(F.size("literature") > 0).distinct()
    per_list = (
        lists.select("literature", F.explode(F.transform("literature", lambda x: F.upper(F.trim(x)))).alias("ref"))
        .join(dates, "ref")
        .groupBy("literature")
        .agg(F.min("publicationDate").alias("publicationDate"))
        .withColumn("_dealt", dealt)
    )
    ev = ev.withColumn("_dealt", F.coalesce(dealt, F.xxhash64(*fields)))
    return ev.join(per_list, ["literature", "_dealt"], "left").drop("_dealt")


def earliest_date(ev: DataFrame) -> DataFrame:
    """``evidenceDate``: textually least non-null date among those present."""
    present = [F.col(c) for c in DATE_COLUMNS if c in ev.columns]
    if not present:
        return ev.withColumn("evidenceDate", F.lit(None).cast("string"))
    value = present[0] if len(present) == 1 else F.least(*present)
    return ev.withColumn("evidenceDate", value)


def _by_source(profiles: list[SourceProfile], rule) -> F.Column | None:
    """One expression choosing each provider's rule by ``datasourceId``; null where a provider has none."""
    branches = [(p.datasource_id, rule(p)) for p in profiles if rule(p) is not None]
    if not branches:
        return None
    if len(profiles) == 1:
        return branches[0][1]
    out = None
    for ds, c in branches:
        cond = F.col("datasourceId") == ds
        out = F.when(cond, c) if out is None else out.when(cond, c)
    return out


def score_evidence(ev: DataFrame, score: F.Column) -> DataFrame:
    """``score`` from the provider's rule; null, below 0 or above 1 is flagged."""
    out = ev.withColumn("score", score.cast("double"))
    bad = F.col("score").isNull() | (F.col("score") < 0) | (F.col("score") > 1)
    return out.withColumn(QC, add_flag(QC, bad, NO_SCORE))


def _expr(rule: str | None):
    return None if rule is None else F.expr(rule)


def check_rows(raw: DataFrame, terms: DataFrame, literature: DataFrame, profiles: list[SourceProfile]) -> tuple[DataFrame, DataFrame]:
    """(checked, selected): the providers' rows with disease, dates, score and flags, but no gene; and before any check.

    ``_content`` is the text of an evidence id after its gene.
    """
    register_score_functions(raw.sparkSession)
    ev = conform_schema(raw, EVIDENCE_SCHEMA)
    require_columns(ev, REQUIRED_EVIDENCE_COLUMNS)
    ev = ev.where(F.col("datasourceId").isin(*[p.datasource_id for p in profiles]))
    for p in profiles:
        for name, dtype in p.optional_columns:
            if name not in ev.columns:
                ev = ev.withColumn(name, F.lit(None).cast(dtype))
    selected = ev
    ev = ev.withColumn(QC, F.array().cast("array<string>"))
    ev = resolve_diseases(ev, disease_lookup(terms))
    ev = resolve_publication_date(ev, publication_dates(literature))
    ev = earliest_date(ev)
    ev = score_evidence(ev, _by_source(profiles, lambda p: F.expr(p.score)))
    trait = _by_source(profiles, lambda p: _expr(p.direction_on_trait))
    if trait is not None:
        ev = ev.withColumn("directionOnTrait", trait.cast("string"))
    columns = set(ev.columns)
    ev = ev.withColumn(
        "_content", _by_source(profiles, lambda p: content_text([f for f in p.all_id_fields if f != "targetId" and f in columns]))
    )
    if "variantId" in ev.columns:
        ev = ev.withColumn("variantId", shorten_variant_id("variantId"))
    return ev, selected


def add_genes(checked: DataFrame, selected: DataFrame, genes: DataFrame, profiles: list[SourceProfile]) -> DataFrame:
    """One row per checked row and gene that it names, with the gene's flags and direction, and the evidence id."""
    ev = resolve_targets(checked, target_lookup(genes), selected)
    excluded = _by_source(
        profiles, lambda p: F.col("biotype").isin(*p.excluded_biotypes) if p.excluded_biotypes else None
    )
    if excluded is not None:
        ev = ev.withColumn(QC, add_flag(QC, excluded, BAD_BIOTYPE))
    target = _by_source(profiles, lambda p: _expr(p.direction_on_target))
    if target is not None:
        ev = ev.withColumn("directionOnTarget", target.cast("string"))
    return ev.withColumn("id", content_id(["targetId", "_content"])).drop("biotype", "targetRole", "_content")


def check_evidence(
    raw: DataFrame,
    genes: DataFrame,
    terms: DataFrame,
    literature: DataFrame,
    profiles: SourceProfile | list[SourceProfile],
) -> DataFrame:
    """Raw evidence of one or more providers, resolved, dated, scored and flagged, but not yet for duplicates.

    Several providers are checked in one pass: one scan and one set of lookup
    joins, with each provider's rules chosen by ``datasourceId``.
    """
    profiles = [profiles] if isinstance(profiles, SourceProfile) else list(profiles)
    return add_genes(*check_rows(raw, terms, literature, profiles), genes, profiles)


def flag_repeated_evidence(checked: DataFrame, key: str = "id") -> DataFrame:
    """Flag all rows but the best one of every evidence id."""
    preference = [
        F.size(F.filter(QC, lambda f: f != DUPLICATED)),
        F.col("score").isNull(),
        -F.col("score"),
        F.col("evidenceDate").isNull(),
        F.col("evidenceDate"),
    ]
    return flag_duplicates(checked, key, preference)


def validate_evidence(
    raw: DataFrame,
    genes: DataFrame,
    terms: DataFrame,
    literature: DataFrame,
    profiles: SourceProfile | list[SourceProfile],
) -> DataFrame:
    """Validate raw evidence of one or more providers; every output row carries its quality flags.

    Rows that repeat each other do so for every gene that they name, so
    duplicates are flagged first. A symbol may name many genes: their rows are
    made last and pass no further shuffle.
    """
    profiles = [profiles] if isinstance(profiles, SourceProfile) else list(profiles)
    checked, selected = check_rows(raw, terms, literature, profiles)
    return add_genes(flag_repeated_evidence(checked, "_content"), selected, genes, profiles)


def validate_source(spark: SparkSession, base: str, datasource_id: str) -> DataFrame:
    """All rows of one provider's delivery in a release folder, validated and flagged."""
    return validate_evidence(
        tables.read(spark, base, "evidence_raw"),
        tables.read(spark, base, "gene_targets"),
        tables.read(spark, base, "disease_terms"),
        tables.read(spark, base, "literature_index"),
        PROFILES[datasource_id],
    )


def write_split(flagged: DataFrame, destination: str, datasource_id: str) -> tuple[str, str]:
    """Write the valid and the rejected rows of one provider, overwriting both; returns the two paths.

    The flagged table is written first, so both come from the same evaluation.
    """
    staged = f"{destination.rstrip('/')}/_flagged_{datasource_id}"
    flagged.write.mode("overwrite").parquet(staged)
    flagged = flagged.sparkSession.read.parquet(staged)
    valid, rejected = split_valid(flagged)
    valid_path = f"{destination.rstrip('/')}/evidence_{datasource_id}"
    rejected_path = f"{destination.rstrip('/')}/excluded_{datasource_id}"
    valid.write.mode("overwrite").parquet(valid_path)
    rejected.write.mode("overwrite").parquet(rejected_path)
    return valid_path, rejected_path


def run_validation(
    spark: SparkSession,
    evidence_path: str,
    lookup_base: str,
    destination: str,
    datasource_id: str,
    evidence_format: str = "parquet",
) -> tuple[str, str]:
    """The validation step: read a delivery, write valid and rejected tables, overwriting both.

    ``lookup_base`` is a release folder holding gene_targets, disease_terms and
    literature_index. Returns the two output paths. The flagged table is
    materialised once, so both outputs come from the same evaluation.
    """
    reader = spark.read
    if evidence_format == "json":
        declared = set(EVIDENCE_SCHEMA.fieldNames())
        others = [f for f in spark.read.json(evidence_path).schema.fields if f.name not in declared]
        reader = reader.schema(T.StructType([*EVIDENCE_SCHEMA.fields, *others]))
    raw = reader.format(evidence_format).load(evidence_path)
    flagged = validate_evidence(
        raw,
        tables.read(spark, lookup_base, "gene_targets"),
        tables.read(spark, lookup_base, "disease_terms"),
        tables.read(spark, lookup_base, "literature_index"),
        PROFILES[datasource_id],
    )
    return write_split(flagged, destination, datasource_id)


# ---------------------------------------------------------------- queries

COMMON_COLUMNS = ["id", "targetId", "diseaseId"]


def validate_literature_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Validated europepmc evidence: genes and diseases resolved, dated, scored, identified and flagged."""
    return validate_source(spark, base, "europepmc").select(
        "id",
        "datasourceId",
        "datatypeId",
        "targetFromSourceId",
        "targetId",
        "diseaseFromSourceMappedId",
        "diseaseId",
        "literature",
        "score",
        "publicationDate",
        "evidenceDate",
        QC,
    )


def validate_gwas_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Validated GWAS credible-set evidence, with long variant ids shortened."""
    return validate_source(spark, base, "gwas_credible_sets").select(
        "id", "datasourceId", "targetId", "diseaseId", "studyLocusId", "variantId", "score", "evidenceDate", QC
    )


def validate_variant_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Validated eva evidence: clinical significance plus review status, and the direction on the trait."""
    return validate_source(spark, base, "eva").select(*COMMON_COLUMNS, "variantId", "score", "directionOnTrait", QC)


def validate_gene_burden_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Validated gene-burden evidence scored on a log p-value scale, with loss-of-function direction."""
    return validate_source(spark, base, "gene_burden").select(
        *COMMON_COLUMNS, "score", "directionOnTarget", "directionOnTrait", "pValueMantissa", "pValueExponent", QC
    )


def validate_curated_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Validated curated gene-disease validity evidence (clingen)."""
    return validate_source(spark, base, "clingen").select(
        *COMMON_COLUMNS, "confidence", "score", "evidenceDate", QC
    )


def validate_animal_model_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Validated mouse-model evidence (impc) with risk and loss-of-function directions."""
    return validate_source(spark, base, "impc").select(
        *COMMON_COLUMNS, "score", "directionOnTrait", "directionOnTarget", QC
    )


def validate_rare_disease_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Validated rare-disease evidence (orphanet) with risk direction."""
    return validate_source(spark, base, "orphanet").select(*COMMON_COLUMNS, "score", "directionOnTrait", QC)


def validate_somatic_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Validated somatic evidence: intogen and cancer_gene_census, each by its own profile."""
    df = validate_evidence(
        tables.read(spark, base, "evidence_raw"),
        tables.read(spark, base, "gene_targets"),
        tables.read(spark, base, "disease_terms"),
        tables.read(spark, base, "literature_index"),
        [PROFILES["intogen"], PROFILES["cancer_gene_census"]],
    )
    return df.select("id", "datasourceId", "targetId", "diseaseId", "score", "directionOnTrait", "directionOnTarget", QC)


def validate_screen_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Validated CRISPR screen evidence scored on a log p-value scale."""
    return validate_source(spark, base, "crispr_screen").select(*COMMON_COLUMNS, "studyId", "score", QC)


def validate_protein_literature_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Validated protein literature evidence (uniprot_literature) scored by curated confidence."""
    return validate_source(spark, base, "uniprot_literature").select(*COMMON_COLUMNS, "confidence", "score", QC)


SCORED_COLUMNS = ["id", "datasourceId", "datatypeId", "targetId", "diseaseId", "score", "evidenceDate"]


def validate_all(
    raw: DataFrame, genes: DataFrame, terms: DataFrame, literature: DataFrame, sources=None
) -> DataFrame:
    """Flagged evidence of every listed provider (default: every profile), in one pass.

    By default rows of providers without a profile, or of none, stay too, flagged
    and unresolved.
    """
    df = validate_evidence(raw, genes, terms, literature, [PROFILES[s] for s in sources or PROFILES])
    if not sources:
        known = F.coalesce(F.col("datasourceId").isin(*PROFILES), F.lit(False))
        others = conform_schema(raw, EVIDENCE_SCHEMA).where(~known).withColumn(QC, F.array(F.lit(UNKNOWN_SOURCE)))
        df = df.unionByName(others, allowMissingColumns=True)
    for c in ("directionOnTrait", "directionOnTarget"):
        if c not in df.columns:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def validate_all_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Every provider in the raw evidence validated with its own profile, flags included."""
    return validate_all(
        tables.read(spark, base, "evidence_raw"),
        tables.read(spark, base, "gene_targets"),
        tables.read(spark, base, "disease_terms"),
        tables.read(spark, base, "literature_index"),
    )


def with_year(valid: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Adds ``year`` from the evidence date (undated: ``as_of_year + 1``) and drops later, future-dated rows."""
    return valid.withColumn("year", evidence_year("evidenceDate", as_of_year + 1)).where(
        F.col("year") <= as_of_year + 1
    )


def scored_from_tables(
    raw: DataFrame, genes: DataFrame, terms: DataFrame, literature: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Valid evidence of the scored providers with its year: the input of association scoring.

    Matched text passages are not part of the scoring input, so they are
    pruned before validation instead of being shuffled through it.
    """
    flagged = validate_all(raw.drop("textMiningSentences"), genes, terms, literature, SCORED_SOURCES)
    valid, _ = split_valid(flagged.select(*SCORED_COLUMNS, QC))
    return with_year(valid.select(*SCORED_COLUMNS), as_of_year)


def scored_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Union of valid evidence of the scored providers, one row per evidence id, with its year."""
    return scored_from_tables(
        tables.read(spark, base, "evidence_raw"),
        tables.read(spark, base, "gene_targets"),
        tables.read(spark, base, "disease_terms"),
        tables.read(spark, base, "literature_index"),
    )


def evidence_years(spark: SparkSession, base: str) -> DataFrame:
    """Year of each distinct release-date text of the raw evidence, with its row count."""
    raw = tables.read(spark, base, "evidence_raw")
    return raw.groupBy("releaseDate").agg(F.count(F.lit(1)).alias("rows")).select(
        "releaseDate", evidence_year("releaseDate", UNDATED_YEAR).alias("year"), "rows"
    )


def split_evidence_by_known_target(spark: SparkSession, base: str) -> DataFrame:
    """Every raw evidence row with ``known``: whether its gene id is in the gene index, exactly."""
    raw = tables.read(spark, base, "evidence_raw").select(
        "datasourceId", "targetFromSourceId", "diseaseFromSourceMappedId"
    )
    genes = tables.read(spark, base, "gene_targets").select(F.col("id").alias("_gid")).distinct()
    joined = raw.join(genes, raw["targetFromSourceId"] == genes["_gid"], "left")
    return joined.select(
        "datasourceId", "targetFromSourceId", "diseaseFromSourceMappedId", F.col("_gid").isNotNull().alias("known")
    )


def write_known_target_split(spark: SparkSession, base: str, destination: str) -> None:
    """Write the kept (known gene) and excluded evidence rows as two tables, overwriting them."""
    raw = tables.read(spark, base, "evidence_raw")
    genes = tables.read(spark, base, "gene_targets").select(F.col("id").alias("targetFromSourceId")).distinct()
    raw.join(genes, "targetFromSourceId", "left_semi").write.mode("overwrite").parquet(f"{destination}/kept")
    raw.join(genes, "targetFromSourceId", "left_anti").write.mode("overwrite").parquet(f"{destination}/excluded")
