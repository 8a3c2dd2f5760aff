"""Association scoring: yearly target-disease scores with a novelty signal.

Pipeline, per evidence table (direct, or propagated to ancestor diseases):

1. ``source_scores_by_year``: per source, gene, disease and year with evidence,
   the rank-discounted sum of the 50 best scores so far over H(1000).
2. ``overall_scores_by_year``: per pair and year, the same sum over each
   source's latest score times its weight.
3. ``datatype_scores_by_year``: per pair, datatype and year, the unweighted sum
   over the datatype's sources, over H(n) for its n sources so far.
4. Collation: a dense spine from the pair's first year minus 5 to the undated
   year, carried scores, score changes and their decayed maximum (novelty),
   and one row per association with its yearly history.

Scale: evidence is cut to the 50 best scores per group and year before the
shuffle (partial window-group limit), so a hot disease or pair sends a
bounded number of rows. Every later step works on one row per group and
year. The weights table has one row per provider; the planner broadcasts it by
its size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.functions.columns import H1000, TOP_K, harmonic_sum
from evidentia.operators.timeseries import collate_series, cumulative_harmonic_score, yearly_top_scores
from evidentia.plans.evidence import AS_OF_YEAR, UNDATED_YEAR, scored_evidence
from evidentia.session import work_path

PAIR = ["targetId", "diseaseId"]
SOURCE_KEYS = ["datasourceId", "datatypeId", "targetId", "diseaseId"]
ASSOCIATION_KEYS = ["diseaseId", "targetId", "aggregationType", "aggregationValue"]
YEARLY_COLUMNS = ASSOCIATION_KEYS + ["year", "associationScore", "yearlyEvidenceCount"]

# Bands of equal width in which the scores of one pair are ranked.
SCORE_BANDS = 1_024

# Novelty parameters: look-back window in years, logistic decay scale and shift.
NOVELTY_WINDOW = 10
NOVELTY_SCALE = 2.0
NOVELTY_SHIFT = 3.0
SPINE_LEAD_YEARS = 5


def harmonic_normaliser_column(n: F.Column) -> F.Column:
    """H(n) as a column: sum of 1 / i^2 for i = 1..n."""
    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0.0), lambda acc, i: acc + F.lit(1.0) / (i * i))


# ---------------------------------------------------------------- roll-ups


def source_scores(scored: DataFrame, k: int = TOP_K) -> DataFrame:
    """Cumulative yearly score per source, gene and disease, for years with evidence (score > 0 only).

    A source group is keyed by source, gene and disease; its ``datatypeId`` is
    the smallest datatype among its rows, so rows that disagree on the
    datatype never split a group.
    """
    keys = ["datasourceId", "targetId", "diseaseId"]
    positive = scored.where(F.col("score") > 0).select(*keys, "datatypeId", "year", "score")
    yearly = yearly_top_scores(positive, keys, k=k, extra_aggregates=[F.min("datatypeId").alias("_dt")])
    out = cumulative_harmonic_score(yearly, keys, k=k)
    whole = Window.partitionBy(*keys)
    return out.select(
        "datasourceId",
        F.min("_dt").over(whole).alias("datatypeId"),
        "targetId",
        "diseaseId",
        "year",
        "associationScore",
        "yearlyEvidenceCount",
        F.lit("datasourceId").alias("aggregationType"),
        F.col("datasourceId").alias("aggregationValue"),
    )


def _weighted(source: DataFrame, weights: DataFrame) -> DataFrame:
    w = weights.select("datasourceId", "weight", F.col("datatypeId").alias("weightDatatypeId"))
    return source.join(w, "datasourceId")


def _rollup(src: DataFrame, group: list[str], value: F.Column, normaliser, k: int) -> DataFrame:
    """Per group and year with a row: rank-discounted sum over each source's latest value so far.

    Each group's source-year rows (bounded by sources x calendar years) are
    gathered into one sorted array after one shuffle by group; every year's
    value is computed from that array, so no (group, year, source) grid is
    joined. ``normaliser`` maps the number of sources seen to the divisor.
    """
    entry = F.struct(
        F.col("year").alias("y"),
        F.col("datasourceId").alias("k"),
        value.cast("double").alias("v"),
        F.col("yearlyEvidenceCount").cast("long").alias("c"),
    )
    per_group = src.repartition(*group).groupBy(*group).agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    e = F.col("_e")
    rows = per_group.select(*group, e, F.explode(F.array_distinct(F.transform(e, lambda x: x["y"]))).alias("year"))
    y = F.col("year")
    seen = F.array_distinct(F.transform(F.filter(e, lambda x: x["y"] <= y), lambda x: x["k"]))
    latest = F.transform(
        seen,
        lambda s: F.aggregate(e, F.lit(None).cast("double"), lambda a, x: F.when((x["k"] == s) & (x["y"] <= y), x["v"]).otherwise(a)),
    )
    rows = rows.withColumn("_vals", latest)
    best = F.slice(F.sort_array(F.col("_vals"), asc=False), 1, k)
    count = F.aggregate(e, F.lit(0).cast("long"), lambda a, x: a + F.when(x["y"] == y, F.coalesce(x["c"], F.lit(0).cast("long"))).otherwise(F.lit(0).cast("long")))
    return rows.select(
        *group,
        "year",
        (harmonic_sum(best) / normaliser(F.size("_vals"))).alias("associationScore"),
        count.alias("yearlyEvidenceCount"),
    )


def overall_scores(source: DataFrame, weights: DataFrame, k: int = TOP_K) -> DataFrame:
    """Weighted cumulative score per pair and year over each listed source's latest score."""
    out = _rollup(_weighted(source, weights), PAIR, F.col("associationScore") * F.col("weight"), lambda n: F.lit(H1000), k)
    return out.select(
        *PAIR,
        "year",
        "associationScore",
        "yearlyEvidenceCount",
        F.lit("overall").alias("aggregationType"),
        F.lit("None").alias("aggregationValue"),
    )


def datatype_scores(source: DataFrame, weights: DataFrame, k: int = TOP_K) -> DataFrame:
    """Unweighted cumulative score per pair, datatype and year, over H(n) for the n sources seen so far."""
    src = _weighted(source, weights).drop("datatypeId").withColumnRenamed("weightDatatypeId", "datatypeId")
    out = _rollup(src, PAIR + ["datatypeId"], F.col("associationScore"), harmonic_normaliser_column, k)
    return out.select(
        *PAIR,
        "datatypeId",
        "year",
        "associationScore",
        "yearlyEvidenceCount",
        F.lit("datatypeId").alias("aggregationType"),
        F.col("datatypeId").alias("aggregationValue"),
    )


# ---------------------------------------------------------------- propagation


def propagate(scored: DataFrame, closure: DataFrame, live_ids: DataFrame, weights: DataFrame) -> DataFrame:
    """Copy each evidence row to its disease and every strict ancestor (providers that propagate).

    Providers listed with ``toPropagate`` false keep one row with the disease
    unchanged. ``sourceDiseaseId`` keeps the original disease; copies counted
    for a term that is not live are dropped. A hot disease is a skewed join
    key on the evidence side only; adaptive execution splits it.
    """
    flags = weights.select("datasourceId", "toPropagate")
    ev = scored.join(flags, "datasourceId", "left")
    stay = ev.where(F.col("toPropagate") == F.lit(False)).withColumn("sourceDiseaseId", F.col("diseaseId"))
    move = ev.where(F.coalesce(F.col("toPropagate"), F.lit(True)))
    expansion = live_ids.select(F.col("id").alias("_from"), F.col("id").alias("_term")).unionByName(
        closure.select(F.col("id").alias("_from"), F.col("ancestor").alias("_term"))
    )
    moved = (
        move.join(expansion, move["diseaseId"] == expansion["_from"])
        .withColumn("sourceDiseaseId", F.col("diseaseId"))
        .withColumn("diseaseId", F.col("_term"))
        .drop("_from", "_term")
    )
    return stay.unionByName(moved).drop("toPropagate")


# ---------------------------------------------------------------- collation


def collate(rows: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """One row per association: dense yearly history, headline score, current novelty, evidence count.

    The spine of every association starts five years before the first year
    of its pair in ``rows`` (across all aggregation values) and ends at the
    undated year.
    """
    return collate_series(
        rows.select(*YEARLY_COLUMNS),
        pair=["diseaseId", "targetId"],
        keys=ASSOCIATION_KEYS,
        undated_year=as_of_year + 1,
        lead_years=SPINE_LEAD_YEARS,
        window=NOVELTY_WINDOW,
        scale=NOVELTY_SCALE,
        shift=NOVELTY_SHIFT,
    )


AGGREGATIONS = ("datasourceId", "datatypeId", "overall")


def association_tables(
    evidence: DataFrame, weights: DataFrame, as_of_year: int = AS_OF_YEAR, aggregations=AGGREGATIONS
) -> dict[str, DataFrame]:
    """The collated tables of one evidence table: by source, by datatype and overall (or a subset)."""
    src = source_scores(evidence)
    if len(aggregations) > 1:
        path = work_path(evidence.sparkSession, "source-scores")
        src.write.mode("overwrite").parquet(path)
        src = evidence.sparkSession.read.parquet(path)
    build = {
        "datasourceId": lambda: src,
        "datatypeId": lambda: datatype_scores(src, weights),
        "overall": lambda: overall_scores(src, weights),
    }
    return {agg: collate(build[agg]().select(*YEARLY_COLUMNS), as_of_year) for agg in aggregations}


def release_tables(
    direct: DataFrame,
    propagated: DataFrame,
    weights: DataFrame,
    as_of_year: int = AS_OF_YEAR,
    aggregations=AGGREGATIONS,
) -> dict[tuple[bool, str], DataFrame]:
    """The association tables, keyed by (isDirect, aggregationType): six by default."""
    out = {}
    for is_direct, ev in ((True, direct), (False, propagated)):
        for agg, df in association_tables(ev, weights, as_of_year, aggregations).items():
            out[(is_direct, agg)] = df.withColumn("isDirect", F.lit(is_direct))
    return out


RELEASE_COLUMNS = [
    "isDirect",
    "diseaseId",
    "targetId",
    "aggregationType",
    "aggregationValue",
    "associationScore",
    "evidenceCount",
    "currentNovelty",
    "timeseries",
]


def _stack(frames) -> DataFrame:
    frames = list(frames)
    out = frames[0].select(*RELEASE_COLUMNS)
    for f in frames[1:]:
        out = out.unionByName(f.select(*RELEASE_COLUMNS))
    return out


# ---------------------------------------------------------------- queries


def source_harmonic_sums(spark: SparkSession, base: str) -> DataFrame:
    """Rank-discounted sum of the 50 best scores per source, gene and disease, with all-row counts."""
    scored = scored_evidence(spark, base).where(F.col("score") > 0)
    keys = ["datasourceId", "targetId", "diseaseId"]
    w = Window.partitionBy(*keys).orderBy(F.col("score").desc())
    tops = (
        scored.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= TOP_K)
        .groupBy(*keys)
        .agg(harmonic_sum(F.sort_array(F.collect_list("score"), asc=False)).alias("harmonicSum"))
    )
    counts = scored.groupBy(*keys).agg(F.count(F.lit(1)).alias("evidenceCount"))
    return tops.join(counts, keys).select(
        *keys, "harmonicSum", (F.col("harmonicSum") / F.lit(H1000)).alias("normalisedScore"), "evidenceCount"
    )


def harmonic_prefix(n: F.Column) -> F.Column:
    """H(n) = sum of 1 / i^2 for i = 1..n, for any n >= 0.

    H(n) is pi^2 / 6 less the tail of the series: its next ten terms, and for
    the rest the asymptotic trigamma series, accurate to about 1e-13.
    """
    x = (n + 11).cast("double")
    rest = 1 / x + 1 / (2 * x * x) + 1 / (6 * F.pow(x, 3)) - 1 / (30 * F.pow(x, 5)) + 1 / (42 * F.pow(x, 7)) - 1 / (30 * F.pow(x, 9))
    return F.lit(math.pi**2 / 6) - sum((1 / F.pow((n + i).cast("double"), 2) for i in range(1, 11)), rest)


def pair_harmonic_sums(scored: DataFrame, bands: int = SCORE_BANDS) -> DataFrame:
    """Normalised rank-discounted sum of all scores per gene and disease, without the 50 cap.

    Equal scores are interchangeable, so they collapse into one row with a
    count in a partial aggregate; a block of m equal scores after G greater
    ones weighs H(G + m) - H(G). Scores are ranked within bands of equal width,
    and the totals of the higher bands are added, so the scores of one pair
    spread over many tasks.
    """
    blocks = scored.where("score is not null").groupBy(*PAIR, "score").agg(F.count(F.lit(1)).alias("_m"))
    blocks = blocks.withColumn("_band", F.floor(F.col("score") * bands))
    higher = Window.partitionBy(*PAIR).orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy(*PAIR, "_band").agg(F.sum("_m").alias("_n"))
    totals = totals.select(*PAIR, "_band", F.coalesce(F.sum("_n").over(higher), F.lit(0)).alias("_above"))
    within = Window.partitionBy(*PAIR, "_band").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = blocks.join(totals, [*PAIR, "_band"]).withColumn("_g", F.col("_above") + F.coalesce(F.sum("_m").over(within), F.lit(0)))
    weight = harmonic_prefix(F.col("_g") + F.col("_m")) - harmonic_prefix(F.col("_g"))
    return ranked.groupBy(*PAIR).agg(
        (F.sum(F.col("score") * weight) / F.lit(H1000)).alias("score"),
        F.sum("_m").alias("scoreCount"),
    )


def uncapped_pair_harmonic_sums(spark: SparkSession, base: str) -> DataFrame:
    """Normalised rank-discounted sum of all scores of every gene-disease pair."""
    return pair_harmonic_sums(scored_evidence(spark, base))


def top_evidence_scores(spark: SparkSession, base: str) -> DataFrame:
    """The 50 highest scores of every gene-disease pair, descending, with the count of all its scores."""
    scored = scored_evidence(spark, base).where(F.col("score") > 0)
    w = Window.partitionBy(*PAIR).orderBy(F.col("score").desc())
    tops = (
        scored.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= TOP_K)
        .groupBy(*PAIR)
        .agg(F.sort_array(F.collect_list("score"), asc=False).alias("topScores"))
    )
    counts = scored.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("scoreCount"))
    return tops.join(counts, PAIR)


def best_evidence_per_pair(spark: SparkSession, base: str) -> DataFrame:
    """Every evidence row reaching its pair's best score; ties keep all tied rows."""
    scored = scored_evidence(spark, base)
    best = scored.groupBy(*PAIR).agg(F.max("score").alias("_best"))
    return (
        scored.join(best, PAIR)
        .where(F.col("score") == F.col("_best"))
        .select("id", "datasourceId", "targetId", "diseaseId", "score", "year")
    )


def source_scores_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative yearly association score per source, gene and disease."""
    return source_scores(scored_evidence(spark, base)).select(
        "datasourceId",
        "datatypeId",
        "targetId",
        "diseaseId",
        "year",
        "associationScore",
        "yearlyEvidenceCount",
        "aggregationType",
        "aggregationValue",
    )


def overall_scores_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Weighted cumulative yearly score per gene and disease across all listed sources."""
    weights = tables.read(spark, base, "datasource_weights")
    return overall_scores(source_scores(scored_evidence(spark, base)), weights).select(
        "targetId", "diseaseId", "year", "associationScore", "yearlyEvidenceCount", "aggregationType", "aggregationValue"
    )


def datatype_scores_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Unweighted cumulative yearly score per gene, disease and datatype."""
    weights = tables.read(spark, base, "datasource_weights")
    return datatype_scores(source_scores(scored_evidence(spark, base)), weights).select(
        "targetId",
        "diseaseId",
        "datatypeId",
        "year",
        "associationScore",
        "yearlyEvidenceCount",
        "aggregationType",
        "aggregationValue",
    )


def propagated_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Scored evidence copied to each ancestor of its disease, for indirect associations."""
    from evidentia.plans import ontology

    weights = tables.read(spark, base, "datasource_weights")
    closure = ontology.disease_closure(spark, base)
    live = ontology.live_ids(spark, base)
    return propagate(scored_evidence(spark, base), closure, live, weights).select(
        "id", "datasourceId", "targetId", "sourceDiseaseId", "diseaseId", "score", "year"
    )


def association_novelty(spark: SparkSession, base: str) -> DataFrame:
    """Yearly history, current novelty and headline score of each overall direct association."""
    weights = tables.read(spark, base, "datasource_weights")
    overall = overall_scores(source_scores(scored_evidence(spark, base)), weights)
    return collate(overall.select(*YEARLY_COLUMNS)).select(
        "targetId", "diseaseId", "associationScore", "evidenceCount", "currentNovelty", "timeseries"
    )


def _materialised_propagation(spark: SparkSession, base: str, scored: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Propagated evidence (of ``pairs`` only, if given) written once to the work folder; the three indirect tables reuse it."""
    from evidentia.plans import ontology

    weights = tables.read(spark, base, "datasource_weights")
    prop = propagate(scored, ontology.disease_closure(spark, base), ontology.live_ids(spark, base), weights)
    if pairs is not None:
        prop = prop.join(pairs, PAIR, "left_semi")
    path = work_path(spark, "propagated-evidence")
    prop.select(*SOURCE_KEYS, "year", "score").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def materialised_scored_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Scored evidence written once to the work folder and read back, for plans that use it several times."""
    path = work_path(spark, "scored-evidence")
    scored_evidence(spark, base).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def association_scores(
    spark: SparkSession, base: str, aggregations=AGGREGATIONS, scored: DataFrame | None = None, pairs: DataFrame | None = None
) -> DataFrame:
    """The association release: direct and indirect, by source, by datatype and overall, stacked with isDirect.

    ``pairs`` (targetId, diseaseId) limits the indirect tables to the pairs that a view shows.
    """
    weights = tables.read(spark, base, "datasource_weights")
    direct = (scored if scored is not None else materialised_scored_evidence(spark, base)).select(
        *SOURCE_KEYS, "year", "score"
    )
    propagated = _materialised_propagation(spark, base, direct, pairs)
    return _stack(release_tables(direct, propagated, weights, aggregations=aggregations).values())


# The fields of valid evidence that scoring reads.
VALID_EVIDENCE = "datasourceId string, datatypeId string, targetId string, diseaseId string, score double, evidenceDate string"


def run_associations(spark: SparkSession, evidence_path: str, release_base: str, destination: str) -> dict[str, str]:
    """The association step: read valid evidence, write the six tables and the propagated intermediate.

    ``evidence_path`` holds valid evidence (Parquet, with ``datasourceId``,
    ``datatypeId``, ``targetId``, ``diseaseId``, ``score`` and ``evidenceDate``);
    ``release_base`` holds disease_terms, disease_edges and datasource_weights.
    A rerun overwrites every output.
    """
    from evidentia.plans import ontology
    from evidentia.plans.evidence import with_year

    dest = destination.rstrip("/")
    weights = tables.read(spark, release_base, "datasource_weights")
    evidence = with_year(spark.read.schema(VALID_EVIDENCE).parquet(evidence_path)).select(*SOURCE_KEYS, "year", "score")
    prop = propagate(evidence, ontology.disease_closure(spark, release_base), ontology.live_ids(spark, release_base), weights)
    prop.write.mode("overwrite").parquet(f"{dest}/intermediate/propagated_evidence")
    propagated = spark.read.parquet(f"{dest}/intermediate/propagated_evidence").select(*SOURCE_KEYS, "year", "score")
    paths = {}
    for (is_direct, agg), df in release_tables(evidence, propagated, weights).items():
        name = f"association_{'direct' if is_direct else 'indirect'}_{'by_' + agg if agg != 'overall' else 'overall'}"
        df.select(*RELEASE_COLUMNS).write.mode("overwrite").parquet(f"{dest}/{name}")
        paths[name] = f"{dest}/{name}"
    return paths
