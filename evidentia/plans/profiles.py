"""Per-provider validation profiles.

A profile is data: the provider id, its score rule, the extra fields of its
evidence id, and its direction rules. Rules are Spark SQL expressions over one
evidence row, so a release can change them without code. They may call the
SQL functions ``linear_rescale`` and ``pvalue_linear_score`` (see
:func:`evidentia.functions.sql.register_score_functions`) and read the
resolved gene's cancer role as ``targetRole``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SourceProfile:
    """How one provider's evidence is scored, identified and given directions."""

    datasource_id: str
    score: str
    id_fields: tuple[str, ...] = ()
    direction_on_trait: str | None = None
    direction_on_target: str | None = None
    excluded_biotypes: tuple[str, ...] = ()
    carried_columns: tuple[str, ...] = field(default=())
    optional_columns: tuple[tuple[str, str], ...] = ()

    @property
    def all_id_fields(self) -> tuple[str, ...]:
        return ("targetId", "targetFromSourceId", "diseaseId", "datasourceId") + self.id_fields


# The four fields every evidence id starts with.
BASE_ID_FIELDS = ("targetId", "targetFromSourceId", "diseaseId", "datasourceId")

RISK_WHEN_MAPPED = "CASE WHEN diseaseId IS NOT NULL THEN 'risk' END"

# Clinical significance of a variant and the score it earns.
EVA_SIGNIFICANCE_SCORES = {
    "pathogenic": 0.9,
    "protective": 0.9,
    "drug response": 0.9,
    "association": 0.9,
    "confers sensitivity": 0.9,
    "likely pathogenic": 0.7,
    "risk factor": 0.5,
    "affects": 0.5,
    "established risk allele": 0.5,
    "other": 0.3,
    "uncertain significance": 0.3,
    "uncertain risk allele": 0.3,
    "conflicting interpretations of pathogenicity": 0.3,
    "conflicting data from submitters": 0.3,
    "low penetrance": 0.3,
    "likely risk allele": 0.3,
    "benign": 0.0,
    "likely benign": 0.0,
    "not provided": 0.0,
    "evidence only": 0.0,
    "association not found": 0.0,
}

# Review status of a variant classification and the bonus it adds.
EVA_REVIEW_BONUS = {
    "practice guideline": 0.1,
    "reviewed by expert panel": 0.07,
    "criteria provided, multiple submitters, no conflicts": 0.05,
    "criteria provided, conflicting interpretations": 0.02,
    "criteria provided, single submitter": 0.02,
}

# Curated gene-disease validity classification and its score.
CLINGEN_SCORES = {
    "Definitive": 1.0,
    "Strong": 1.0,
    "Moderate": 0.5,
    "Limited": 0.01,
    "Disputed": 0.01,
    "Refuted": 0.01,
    "No Known Disease Relationship": 0.01,
}

# Curated confidence of a protein literature association and its score.
UNIPROT_SCORES = {"high": 1.0, "medium": 0.5}

# Assessment status of a rare-disease gene association and its score.
ORPHANET_SCORES = {"Assessed": 1.0, "Not yet assessed": 0.5}

# Curated confidence of a gene-panel entry and its score.
GENE_PANEL_SCORES = {"definitive": 1.0, "both RD and IF": 1.0, "strong": 1.0, "moderate": 0.5, "limited": 0.01}

# Gene biotypes whose expression evidence is rejected.
EXPRESSION_EXCLUDED_BIOTYPES = (
    "IG_C_pseudogene",
    "IG_J_pseudogene",
    "IG_pseudogene",
    "IG_V_pseudogene",
    "polymorphic_pseudogene",
    "processed_pseudogene",
    "pseudogene",
    "rRNA",
    "rRNA_pseudogene",
    "snoRNA",
    "snRNA",
    "transcribed_processed_pseudogene",
    "transcribed_unitary_pseudogene",
    "transcribed_unprocessed_pseudogene",
    "TR_J_pseudogene",
    "TR_V_pseudogene",
    "unitary_pseudogene",
    "unprocessed_pseudogene",
)


def sql_map(mapping: dict[str, float]) -> str:
    """A Spark SQL ``map(...)`` literal with double values."""
    pairs = ", ".join(f"'{k.replace(chr(39), chr(92) + chr(39))}', CAST({v!r} AS DOUBLE)" for k, v in mapping.items())
    return f"map({pairs})"


def lookup_score(column: str, mapping: dict[str, float]) -> str:
    """Exact, case-sensitive lookup; any other value gives null."""
    return f"try_element_at({sql_map(mapping)}, {column})"


EVA_SCORE = (
    f"coalesce(array_max(transform(clinicalSignificances, x -> "
    f"coalesce(try_element_at({sql_map(EVA_SIGNIFICANCE_SCORES)}, x), 0D))), 0D)"
    f" + coalesce(try_element_at({sql_map(EVA_REVIEW_BONUS)}, confidence), 0D)"
)

EVA_DIRECTION_ON_TRAIT = (
    "CASE WHEN concat_ws('', clinicalSignificances) RLIKE '(?i)pathogenic' "
    "AND concat_ws('', clinicalSignificances) RLIKE '(?i)protect' THEN NULL "
    "WHEN concat_ws('', clinicalSignificances) RLIKE '(?i)pathogenic' THEN 'risk' "
    "WHEN concat_ws('', clinicalSignificances) RLIKE '(?i)protect' THEN 'protect' END"
)

BURDEN_DIRECTION_ON_TRAIT = (
    "CASE WHEN oddsRatio > 1 THEN 'risk' WHEN oddsRatio < 1 THEN 'protect' "
    "WHEN beta > 0 THEN 'risk' WHEN beta < 0 THEN 'protect' END"
)

# Gene panels arrive in a shape of their own, with consequence and inheritance columns.
GENE_PANELS = SourceProfile(
    "gene2phenotype",
    score=lookup_score("confidence", GENE_PANEL_SCORES),
    id_fields=("diseaseFromSource", "allelicRequirements", "studyId"),
    direction_on_trait=RISK_WHEN_MAPPED,
    direction_on_target="CASE variantFunctionalConsequenceId WHEN 'SO_0002315' THEN 'GoF' WHEN 'SO_0002317' THEN 'LoF' END",
)

PROFILES: dict[str, SourceProfile] = {
    p.datasource_id: p
    for p in [
        SourceProfile(
            "europepmc",
            score="CASE WHEN resourceScore IS NOT NULL THEN least(resourceScore / 100D, 1D) END",
            id_fields=("literature",),
        ),
        SourceProfile(
            "gwas_credible_sets",
            score="CAST(resourceScore AS DOUBLE)",
            id_fields=("studyLocusId",),
            carried_columns=("studyLocusId", "variantId"),
        ),
        SourceProfile(
            "eva",
            score=EVA_SCORE,
            id_fields=("studyId", "variantId"),
            direction_on_trait=EVA_DIRECTION_ON_TRAIT,
            carried_columns=("variantId",),
        ),
        SourceProfile(
            "gene_burden",
            score="pvalue_linear_score(resourceScore, 1e-7D, 1e-17D, 0.25D, 1D)",
            id_fields=("ancestryId", "diseaseFromSource", "statisticalMethod"),
            direction_on_trait=BURDEN_DIRECTION_ON_TRAIT,
            direction_on_target="'LoF'",
            carried_columns=("pValueMantissa", "pValueExponent", "oddsRatio", "beta"),
        ),
        SourceProfile(
            "clingen",
            score=lookup_score("confidence", CLINGEN_SCORES),
            id_fields=("diseaseFromSource", "studyId"),
            carried_columns=("confidence",),
        ),
        SourceProfile(
            "impc",
            score="resourceScore / 100D",
            id_fields=("diseaseFromSource",),
            direction_on_trait=RISK_WHEN_MAPPED,
            direction_on_target="CASE WHEN diseaseId IS NOT NULL THEN 'LoF' END",
        ),
        SourceProfile(
            "orphanet",
            score=lookup_score("confidence", ORPHANET_SCORES),
            id_fields=("diseaseFromSourceId",),
            direction_on_trait=RISK_WHEN_MAPPED,
        ),
        SourceProfile(
            "intogen",
            score="pvalue_linear_score(resourceScore, 0.1D, 1e-10D, 0.25D, 1D)",
            direction_on_trait=RISK_WHEN_MAPPED,
        ),
        SourceProfile(
            "cancer_gene_census",
            score="CAST(resourceScore AS DOUBLE)",
            direction_on_trait=RISK_WHEN_MAPPED,
            direction_on_target="CASE targetRole WHEN 'oncogene' THEN 'GoF' WHEN 'tsg' THEN 'LoF' END",
        ),
        SourceProfile(
            "crispr_screen",
            score="pvalue_linear_score(resourceScore, 0.5D, 0.005D, 0D, 1D)",
            id_fields=("studyId",),
            carried_columns=("studyId",),
        ),
        SourceProfile(
            "uniprot_literature",
            score=lookup_score("confidence", UNIPROT_SCORES),
            id_fields=("diseaseFromSource",),
            carried_columns=("confidence",),
        ),
        SourceProfile(
            "expression_atlas",
            score=(
                "CASE WHEN pvalue_linear_score(resourceScore) IS NOT NULL AND log2FoldChangeValue IS NOT NULL"
                " AND log2FoldChangePercentileRank IS NOT NULL THEN least(pvalue_linear_score(resourceScore)"
                " * (abs(log2FoldChangeValue) / 10D) * (log2FoldChangePercentileRank / 100D), 1D) END"
            ),
            id_fields=("contrast", "studyId"),
            excluded_biotypes=EXPRESSION_EXCLUDED_BIOTYPES,
            optional_columns=(("log2FoldChangeValue", "double"), ("log2FoldChangePercentileRank", "double")),
        ),
    ]
}

# The providers whose valid evidence feeds association scoring.
SCORED_SOURCES = (
    "europepmc",
    "gwas_credible_sets",
    "eva",
    "gene_burden",
    "clingen",
    "impc",
    "orphanet",
    "intogen",
    "cancer_gene_census",
    "crispr_screen",
    "uniprot_literature",
)
