"""Disease ontology processing: remap, close, describe and index terms.

Inputs are OBO-graph style node and edge tables (``disease_terms``,
``disease_edges``) with IRIs; outputs use short ids (the IRI's last segment).
A term is *live* when its type is CLASS and it is not deprecated. A deprecated
term may name its replacement through an ``IAO_0100001`` property value.

The graph is reference-sized (it grows with the ontology, not with evidence),
but nothing here collects it: the closure is a checkpointed doubling loop of
joins, and every attribute is a grouped aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evidentia import tables
from evidentia.functions.columns import normalise_label, short_id
from evidentia.operators.graph import transitive_closure
from evidentia.plans.evidence import disease_lookup, live_terms, replacements
from evidentia.sources.writers import write_json_lines

IS_A = "is_a"
PART_OF_SUFFIX = "BFO_0000050"
REPLACED_BY = "IAO_0100001"
THERAPEUTIC_AREA_SUBSET = '"therapeutic_area"'

# Prefix ranks for choosing among live terms with the same label: lowest wins.
PREFIX_RANKS = {"efo": 1, "mondo": 2, "oba": 3, "orphanet": 4, "hp": 100}
UNKNOWN_PREFIX_RANK = 99

SYNONYM_KINDS = {
    "hasExactSynonym": "exactSynonyms",
    "hasRelatedSynonym": "relatedSynonyms",
    "hasNarrowSynonym": "narrowSynonyms",
    "hasBroadSynonym": "broadSynonyms",
}



def _empty() -> F.Column:
    return F.array().cast("array<string>")


def _sorted_set(c) -> F.Column:
    return F.array_sort(F.collect_set(c))


# ---------------------------------------------------------------- graph


def remap_edges(terms: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges as short ids with deprecated endpoints replaced by their successor (one hop), no self-loops or repeats."""
    rep = replacements(terms)
    e = edges.select(short_id("sub").alias("sub"), "pred", short_id("obj").alias("obj"))
    e = (
        e.join(rep.withColumnRenamed("id", "sub").withColumnRenamed("replacementId", "_subRep"), "sub", "left")
        .join(rep.withColumnRenamed("id", "obj").withColumnRenamed("replacementId", "_objRep"), "obj", "left")
        .select(
            F.coalesce("_subRep", "sub").alias("sub"),
            "pred",
            F.coalesce("_objRep", "obj").alias("obj"),
        )
    )
    return e.where(~F.col("sub").eqNullSafe(F.col("obj"))).distinct()


def live_edges(terms: DataFrame, edges: DataFrame, pred: str | None = IS_A) -> DataFrame:
    """Remapped edges (of one predicate, or all) whose two endpoints are live terms: (child, parent, pred)."""
    live = live_terms(terms).select("id")
    e = remap_edges(terms, edges)
    if pred is not None:
        e = e.where(F.col("pred") == pred)
    return (
        e.join(live.withColumnRenamed("id", "sub"), "sub", "left_semi")
        .join(live.withColumnRenamed("id", "obj"), "obj", "left_semi")
        .select(F.col("sub").alias("child"), F.col("obj").alias("parent"), "pred")
    )


def closure_from(terms: DataFrame, edges: DataFrame, ancestors: DataFrame | None = None) -> DataFrame:
    """(id, ancestor): strict ancestors of live terms over live is-a edges, all or those in ``ancestors``."""
    return transitive_closure(live_edges(terms, edges), "child", "parent", ancestors=ancestors)


def live_ids(spark: SparkSession, base: str) -> DataFrame:
    """Short ids of the live disease terms."""
    return live_terms(tables.read(spark, base, "disease_terms")).select("id")


def disease_closure(spark: SparkSession, base: str) -> DataFrame:
    """All strict ancestors of every live term over the is-a graph (multiple parents, cycles allowed)."""
    return closure_from(tables.read(spark, base, "disease_terms"), tables.read(spark, base, "disease_edges"))


def remapped_edges(spark: SparkSession, base: str) -> DataFrame:
    """Ontology edges with deprecated endpoints replaced by their successors, without self-loops or repeats."""
    return remap_edges(tables.read(spark, base, "disease_terms"), tables.read(spark, base, "disease_edges"))


def parents_children(terms: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, parents, children): direct is-a neighbours of each live term, sorted, [] when none."""
    live = live_terms(terms).select("id")
    e = live_edges(terms, edges)
    parents = e.groupBy(F.col("child").alias("id")).agg(_sorted_set("parent").alias("parents"))
    children = e.groupBy(F.col("parent").alias("id")).agg(_sorted_set("child").alias("children"))
    return (
        live.join(parents, "id", "left")
        .join(children, "id", "left")
        .select("id", F.coalesce("parents", _empty()).alias("parents"), F.coalesce("children", _empty()).alias("children"))
    )


def term_parents_children(spark: SparkSession, base: str) -> DataFrame:
    """Direct parents and children of each live disease term."""
    return parents_children(tables.read(spark, base, "disease_terms"), tables.read(spark, base, "disease_edges"))


def area_terms(terms: DataFrame) -> DataFrame:
    """(area): the live terms marked as therapeutic areas."""
    marked = live_terms(terms).where(F.array_contains(F.col("meta.subsets"), THERAPEUTIC_AREA_SUBSET))
    return marked.select(F.col("id").alias("area"))


def therapeutic_areas_from(terms: DataFrame, closure: DataFrame) -> DataFrame:
    """(id, therapeuticAreas): marked terms among a term and its ancestors; null when none.

    ``closure`` needs to hold no other ancestors than :func:`area_terms`.
    """
    live = live_terms(terms)
    marked = area_terms(terms)
    selves = live.select("id", F.col("id").alias("ancestor"))
    lineage = selves.unionByName(closure.select("id", "ancestor"))
    areas = (
        lineage.join(marked, lineage["ancestor"] == marked["area"])
        .groupBy("id")
        .agg(_sorted_set("area").alias("therapeuticAreas"))
    )
    return live.select("id").join(areas, "id", "left")


def therapeutic_areas(spark: SparkSession, base: str) -> DataFrame:
    """The therapeutic-area terms each live disease term falls under."""
    terms = tables.read(spark, base, "disease_terms")
    return therapeutic_areas_from(terms, closure_from(terms, tables.read(spark, base, "disease_edges"), area_terms(terms)))


def therapeutic_area_labels(spark: SparkSession, base: str) -> DataFrame:
    """Each live term's therapeutic-area ids turned into their distinct labels, sorted; [] when none."""
    terms = tables.read(spark, base, "disease_terms")
    areas = therapeutic_areas_from(terms, closure_from(terms, tables.read(spark, base, "disease_edges"), area_terms(terms)))
    labels = terms.select(short_id("id").alias("area"), F.col("lbl"))
    named = (
        areas.select("id", F.explode("therapeuticAreas").alias("area"))
        .join(labels, "area")
        .where(F.col("lbl").isNotNull())
        .groupBy("id")
        .agg(_sorted_set("lbl").alias("facetTherapeuticAreas"))
    )
    return areas.select("id").join(named, "id", "left").select(
        F.col("id").alias("diseaseId"), F.coalesce("facetTherapeuticAreas", _empty()).alias("facetTherapeuticAreas")
    )


def term_neighbourhood(spark: SparkSession, base: str) -> DataFrame:
    """Each live term with itself, its direct is-a children and its direct part-of members; one hop."""
    terms = tables.read(spark, base, "disease_terms")
    e = live_edges(terms, tables.read(spark, base, "disease_edges"), pred=None)
    near = e.where((F.col("pred") == IS_A) | F.col("pred").endswith(PART_OF_SUFFIX)).select(
        F.col("parent").alias("id"), F.col("child").alias("member")
    )
    live = live_terms(terms).select("id")
    members = live.select("id", F.col("id").alias("member")).unionByName(near)
    return members.groupBy("id").agg(_sorted_set("member").alias("neighbourhood"))


# ---------------------------------------------------------------- term attributes


def merge_duplicates(terms: DataFrame) -> DataFrame:
    """(id, label, winnerId, isWinner) for live terms sharing a lower-cased label with another live term.

    The winner has the lowest prefix rank, then the smallest id. Implemented
    as one grouped ``min`` of (rank, id), joined back; no window over a label.
    """
    live = live_terms(terms).where(F.col("lbl").isNotNull())
    ranks = F.create_map(*[x for k, v in PREFIX_RANKS.items() for x in (F.lit(k), F.lit(v))])
    prefix = F.lower(F.substring_index(F.col("id"), "_", 1))
    cand = live.select(
        "id",
        F.col("lbl").alias("label"),
        F.lower("lbl").alias("_key"),
        F.coalesce(F.try_element_at(ranks, prefix), F.lit(UNKNOWN_PREFIX_RANK)).alias("_rank"),
    )
    groups = cand.groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("_rank", "id")).alias("_win")
    ).where(F.col("_n") >= 2)
    return cand.join(groups, "_key").select(
        "id", "label", F.col("_win.id").alias("winnerId"), (F.col("_win.id") == F.col("id")).alias("isWinner")
    )


def merged_duplicate_terms(spark: SparkSession, base: str) -> DataFrame:
    """Live terms whose labels match ignoring case, with the winner each is to be merged into."""
    return merge_duplicates(tables.read(spark, base, "disease_terms"))


def synonyms_by_kind(terms: DataFrame) -> DataFrame:
    """(id, exactSynonyms, relatedSynonyms, narrowSynonyms, broadSynonyms) of live terms, newlines removed."""
    live = live_terms(terms)
    syn = live.select("id", F.explode("meta.synonyms").alias("s")).select(
        "id", F.col("s.pred").alias("pred"), F.regexp_replace("s.val", "\n", "").alias("val")
    )
    aggs = [
        F.array_sort(F.collect_set(F.when(F.col("pred") == pred, F.col("val")))).alias(name)
        for pred, name in SYNONYM_KINDS.items()
    ]
    per = syn.groupBy("id").agg(*aggs)
    return live.select("id").join(per, "id", "left").select(
        "id", *[F.coalesce(name, _empty()).alias(name) for name in SYNONYM_KINDS.values()]
    )


def disease_synonyms(spark: SparkSession, base: str) -> DataFrame:
    """Synonyms of each live disease term, split by kind."""
    return synonyms_by_kind(tables.read(spark, base, "disease_terms"))


def obsolete_by_replacement(terms: DataFrame) -> DataFrame:
    """(id, obsoleteTerms, obsoleteXrefs): per replacement term, the deprecated terms naming it."""
    rep = replacements(terms)
    xrefs = terms.select(short_id("id").alias("id"), F.col("meta.xrefs").alias("xrefs"))
    joined = rep.join(xrefs, "id", "left")
    exploded = joined.select(
        F.col("replacementId"), F.col("id").alias("obsolete"), F.explode_outer("xrefs").alias("x")
    )
    return exploded.groupBy(F.col("replacementId").alias("id")).agg(
        _sorted_set("obsolete").alias("obsoleteTerms"),
        _sorted_set(F.col("x.val")).alias("obsoleteXrefs"),
    )


def obsolete_terms(spark: SparkSession, base: str) -> DataFrame:
    """For each replacement term, the obsolete ids and cross-references of the terms it replaced."""
    return obsolete_by_replacement(tables.read(spark, base, "disease_terms"))


def label_lookup(terms: DataFrame) -> DataFrame:
    """(name, diseaseId, nameCount): normalised labels and synonyms of live terms."""
    live = live_terms(terms)
    names = live.select(
        "id",
        F.concat(F.array("lbl"), F.coalesce(F.transform("meta.synonyms", lambda s: s["val"]), _empty())).alias("names"),
    )
    pairs = (
        names.select(F.explode("names").alias("raw"), F.col("id").alias("diseaseId"))
        .select(normalise_label("raw").alias("name"), "diseaseId")
        .where(F.col("name").isNotNull())
        .distinct()
    )
    counts = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("nameCount"))
    return pairs.join(counts, "name")


def reference_key(reference: str | F.Column) -> F.Column:
    """A disease id or cross-reference in one spelling: upper case, ``:`` before the number."""
    return F.upper(F.translate(reference, "_", ":"))


def disease_references(terms: DataFrame) -> DataFrame:
    """(reference, diseaseId): ids and cross-references, obsolete ones included, that name a live term."""
    own = short_id("id")
    named = terms.select(own.alias("alias"), F.array_append(F.coalesce(F.transform("meta.xrefs", lambda x: x["val"]), _empty()), own).alias("names"))
    return (
        named.join(disease_lookup(terms), "alias")
        .select(F.explode("names").alias("name"), "diseaseId")
        .select(reference_key("name").alias("reference"), "diseaseId")
        .where("reference is not null")
        .distinct()
    )


def map_diseases(rows: DataFrame, terms: DataFrame, label: str, identifier: str | None = None) -> DataFrame:
    """``rows`` plus ``diseaseFromSourceMappedId``: a row per live term that its label or id names, else one with null."""
    labels = label_lookup(terms).groupBy("name").agg(_sorted_set("diseaseId").alias("_byLabel"))
    found = rows.join(labels, normalise_label(label) == labels["name"], "left").drop("name")
    matches = F.coalesce("_byLabel", _empty())
    if identifier:
        ids = disease_references(terms).groupBy("reference").agg(_sorted_set("diseaseId").alias("_byId"))
        found = found.join(ids, reference_key(identifier) == ids["reference"], "left")
        matches = F.array_union(matches, F.coalesce("_byId", _empty()))
    return found.select(*rows.columns, F.explode_outer(matches).alias("diseaseFromSourceMappedId"))


def disease_label_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Lookup from normalised disease names and synonyms to disease ids; ambiguous names keep every id."""
    return label_lookup(tables.read(spark, base, "disease_terms"))


def hierarchy_rows(terms: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, parentIds, name) per live term."""
    pc = parents_children(terms, edges)
    names = live_terms(terms).select("id", F.col("lbl").alias("name"))
    return pc.join(names, "id").select("id", F.col("parents").alias("parentIds"), "name")


def write_disease_hierarchy(spark: SparkSession, base: str, destination: str) -> str:
    """Write the live hierarchy as JSON lines of (id, parentIds, name), overwriting ``destination``."""
    rows = hierarchy_rows(tables.read(spark, base, "disease_terms"), tables.read(spark, base, "disease_edges"))
    write_json_lines(rows, destination)
    return destination


def disease_hierarchy_json(spark: SparkSession, base: str) -> DataFrame:
    """The live hierarchy written as JSON lines to the work folder and read back."""
    from evidentia.session import work_path
    from evidentia.sources.readers import read_json_lines

    path = work_path(spark, "disease-hierarchy")
    write_disease_hierarchy(spark, base, path)
    return read_json_lines(spark, path, "id STRING, parentIds ARRAY<STRING>, name STRING")


def index_from(terms: DataFrame, edges: DataFrame) -> DataFrame:
    """The disease index: one row per live term with its names, hierarchy, areas and obsolete ids."""
    live = live_terms(terms)
    closure = closure_from(terms, edges)
    pc = parents_children(terms, edges)
    ancestors = closure.groupBy("id").agg(_sorted_set("ancestor").alias("ancestors"))
    descendants = closure.groupBy(F.col("ancestor").alias("id")).agg(_sorted_set("id").alias("descendants"))
    areas = therapeutic_areas_from(terms, closure)
    syn = synonyms_by_kind(terms)
    obsolete = obsolete_by_replacement(terms)
    base = live.select(
        "id",
        "iri",
        F.col("lbl").alias("name"),
        F.col("meta.definition.val").alias("description"),
        F.array_sort(F.array_distinct(F.coalesce(F.transform("meta.xrefs", lambda x: x["val"]), _empty()))).alias(
            "dbXRefs"
        ),
    )
    return (
        base.join(pc, "id", "left")
        .join(ancestors, "id", "left")
        .join(descendants, "id", "left")
        .join(areas, "id", "left")
        .join(syn, "id", "left")
        .join(obsolete, "id", "left")
        .select(
            "id",
            "iri",
            "name",
            "description",
            "dbXRefs",
            "parents",
            "children",
            F.coalesce("ancestors", _empty()).alias("ancestors"),
            F.coalesce("descendants", _empty()).alias("descendants"),
            (F.coalesce(F.size("descendants"), F.lit(0)) == 0).alias("leaf"),
            F.coalesce("therapeuticAreas", _empty()).alias("therapeuticAreas"),
            F.struct(*[F.col(c) for c in SYNONYM_KINDS.values()]).alias("synonyms"),
            F.coalesce("obsoleteTerms", _empty()).alias("obsoleteTerms"),
            F.coalesce("obsoleteXrefs", _empty()).alias("obsoleteXrefs"),
        )
    )


def without_duplicates(terms: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Terms in which the winner of each shared label replaces the others, and edges that lead to the winners instead.

    A term that an earlier one names as its replacement passes that on to its own winner.
    """
    iris = live_terms(terms).select("id", "iri")
    losers = merge_duplicates(terms).where(~F.col("isWinner")).join(iris, "id").select(F.col("iri").alias("_from"), F.col("id").alias("_loser"), "winnerId")
    moved = losers.join(iris, F.col("winnerId") == F.col("id")).select("_from", "_loser", F.col("iri").alias("_to"))
    for end in ("sub", "obj"):
        edges = edges.join(moved.drop("_loser"), F.col(end) == F.col("_from"), "left").withColumn(end, F.coalesce("_to", end)).drop("_from", "_to")
    heirs = replacements(terms).join(moved, F.col("replacementId") == F.col("_loser")).select(F.col("id").alias("_old"), "_to")
    heirs = terms.select(F.col("id").alias("_from")).join(heirs, short_id("_from") == F.col("_old")).select("_from", "_to")
    successor = F.array(F.struct(F.lit(REPLACED_BY).alias("pred"), F.col("_to").alias("val")))
    meta = F.coalesce("meta", F.from_json(F.lit("{}"), terms.schema["meta"].dataType))
    replaced = meta.withField("deprecated", F.lit(True)).withField("basicPropertyValues", successor)
    marked = terms.join(moved.drop("_loser").unionByName(heirs), F.col("id") == F.col("_from"), "left")
    marked = marked.withColumn("meta", F.when(F.col("_to").isNotNull(), replaced).otherwise(F.col("meta")))
    return marked.select(*terms.columns), edges.where("sub != obj").distinct()


def disease_index(spark: SparkSession, base: str) -> DataFrame:
    """The disease index: live terms with names, synonyms, cross-references, hierarchy, areas and obsolete ids.

    Of live terms that share a label, one stays and takes over the others' edges.
    """
    return index_from(*without_duplicates(tables.read(spark, base, "disease_terms"), tables.read(spark, base, "disease_edges")))


def phenotype_index_from(terms: DataFrame, edges: DataFrame, prefix: str | None = "HP_") -> DataFrame:
    """Live terms (of a prefix) with name, namespace, direct parents and obsolete ids.

    Obsolete ids are the term's ``hasAlternativeId`` property values. Missing
    lists stay null rather than empty.
    """
    live = live_terms(terms)
    if prefix:
        live = live.where(F.col("id").startswith(prefix))
    props = F.coalesce(F.col("meta.basicPropertyValues"), F.array())

    def values(suffix: str) -> F.Column:
        return F.transform(F.filter(props, lambda p: p["pred"].endswith(suffix)), lambda p: short_id(p["val"]))

    alt = values("hasAlternativeId")
    namespace = F.get(values("hasOBONamespace"), 0)
    e = live_edges(terms, edges)
    parents = e.groupBy(F.col("child").alias("id")).agg(_sorted_set("parent").alias("parents"))
    return live.select(
        "id",
        F.col("lbl").alias("name"),
        namespace.alias("namespace"),
        F.when(F.size(alt) > 0, F.array_sort(F.array_distinct(alt))).alias("obsoleteTerms"),
    ).join(parents, "id", "left")


def phenotype_index(spark: SparkSession, base: str) -> DataFrame:
    """Human phenotype terms of the ontology tables with parents and obsolete ids."""
    return phenotype_index_from(tables.read(spark, base, "disease_terms"), tables.read(spark, base, "disease_edges"))
