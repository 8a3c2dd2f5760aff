"""Physical plan checks: native expressions, equi-joins, pushed filters and pruned scans."""

import pytest

from evidentia.plans import associations, burden, clinical, evidence, molecules, ontology


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        evidence.scored_evidence,
        evidence.validate_gwas_evidence,
        associations.source_scores_by_year,
        associations.overall_scores_by_year,
        associations.association_novelty,
        clinical.clinical_report_qc,
        clinical.clinical_targets,
        molecules.molecule_index,
        ontology.disease_index,
    ],
)
def test_no_python_and_no_nested_loops(spark, small_base, job):
    p = plan(job(spark, small_base))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p


def test_one_row_statistics_are_broadcast(spark, small_base):
    p = plan(burden.burden_bonferroni(spark, small_base))
    assert "CartesianProduct" not in p


def test_provider_filter_reaches_the_scan(spark, small_base):
    df = evidence.validate_gwas_evidence(spark, small_base)
    formatted = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(datasourceId" in formatted or "PushedFilters: [IsNotNull(datasourceId), EqualTo(datasourceId" in formatted


def test_scan_reads_only_needed_columns(spark, small_base):
    df = burden.pvalue_parts(spark, small_base)
    p = plan(df)
    assert "textMiningSentences" not in p and "literature" not in p
