"""DuckDB reference SQL for the discovery and signal queries, on top of that for associations and reports."""

from __future__ import annotations

from evidentia.plans.reference_sql import REFERENCE_SQL, validation_query

_NAME = "nullif(trim(regexp_replace(lower({x}), '\\s+', ' ', 'g')), '')"
_KEYWORDS = "list_sort(list_distinct(list_filter(list_transform({names}, lambda x: " + _NAME.format(x="x") + "), lambda x: x IS NOT NULL)))"

SEARCH_INDEX = f"""
WITH pairs AS ({REFERENCE_SQL["association_novelty"]}),
syn AS ({REFERENCE_SQL["disease_synonyms"]}),
mol AS ({REFERENCE_SQL["molecule_index"]}),
ind AS ({REFERENCE_SQL["drug_indications"]}),
names AS (SELECT regexp_extract(id, '[^/]*$') AS id, any_value(lbl) AS lbl FROM disease_terms GROUP BY 1),
entries AS (
  SELECT 'target' AS entity, id, approvedSymbol AS name,
         [id, approvedSymbol, approvedName] || coalesce(list_transform(proteinIds, lambda p: p.id), []) AS names FROM gene_targets
  UNION ALL
  SELECT 'disease', id, lbl, [id, lbl] || exactSynonyms || relatedSynonyms || narrowSynonyms || broadSynonyms FROM syn JOIN names USING (id)
  UNION ALL
  SELECT 'drug', id, name, [id, name] || coalesce(tradeNames, []) || coalesce(synonyms, []) FROM mol),
links AS (
  SELECT 'target' AS entity, targetId AS id, count(*) AS links FROM pairs GROUP BY targetId
  UNION ALL SELECT 'disease', diseaseId, count(*) FROM pairs GROUP BY diseaseId
  UNION ALL SELECT 'drug', drugId, len(indications) FROM ind)
SELECT entity, id, name, {_KEYWORDS.format(names="names")} AS keywords, coalesce(links, 0) AS links
FROM entries LEFT JOIN links USING (entity, id)
"""

SIMILAR_DISEASES = f"""
WITH pairs AS (SELECT targetId, diseaseId FROM ({REFERENCE_SQL["association_novelty"]})),
n AS (SELECT diseaseId, count(*) AS n FROM pairs GROUP BY 1),
both_ AS (
  SELECT a.diseaseId, b.diseaseId AS similarDiseaseId, count(*) AS shared
  FROM pairs a JOIN pairs b ON a.targetId = b.targetId AND a.diseaseId <> b.diseaseId GROUP BY 1, 2),
near AS (
  SELECT both_.*, shared / (x.n + y.n - shared) AS similarity
  FROM both_ JOIN n x ON x.diseaseId = both_.diseaseId JOIN n y ON y.diseaseId = similarDiseaseId)
SELECT diseaseId, similarDiseaseId, row_number() OVER (PARTITION BY diseaseId ORDER BY similarity DESC, similarDiseaseId) AS rank, shared, similarity
FROM near QUALIFY rank <= 10
"""

REPURPOSING_CANDIDATES = f"""
WITH pairs AS ({REFERENCE_SQL["association_novelty"]}),
best AS ({REFERENCE_SQL["best_stage_per_drug"]}),
remapped AS ({REFERENCE_SQL["report_disease_remap"]}),
mech AS (SELECT DISTINCT c.c AS drugId, t.t AS targetId FROM drug_mechanisms, unnest(chemblIds) AS c(c), unnest(targets) AS t(t)),
tested AS (
  SELECT DISTINCT u.d.drugId AS drugId, v.s.diseaseId AS diseaseId
  FROM clinical_reports r JOIN remapped m USING (id), unnest(r.drugs) AS u(d), unnest(m.diseases) AS v(s)),
found AS (
  SELECT p.diseaseId, m.drugId, max(p.associationScore) AS score, list_sort(list(DISTINCT p.targetId)) AS targetIds
  FROM pairs p JOIN mech m USING (targetId) JOIN best b ON b.drugId = m.drugId AND b.maximumClinicalStage = 'APPROVAL'
  WHERE NOT EXISTS (SELECT 1 FROM tested t WHERE t.drugId = m.drugId AND t.diseaseId = p.diseaseId) GROUP BY 1, 2)
SELECT diseaseId, drugId, row_number() OVER (PARTITION BY diseaseId ORDER BY score DESC, drugId) AS rank, score, targetIds
FROM found QUALIFY rank <= 10
"""

CLINICAL_GENETIC_SUPPORT = f"""
WITH tested AS ({REFERENCE_SQL["clinical_precedence_evidence"]}),
reached AS ({REFERENCE_SQL["propagated_evidence"]}),
scored AS ({REFERENCE_SQL["scored_evidence"]}),
stages AS (
  SELECT targetId, diseaseId, min(coalesce(list_position(
    ['APPROVAL', 'PREAPPROVAL', 'PHASE_3', 'PHASE_2_3', 'PHASE_2', 'PHASE_1_2', 'PHASE_1', 'EARLY_PHASE_1', 'IND', 'PRECLINICAL'],
    CASE WHEN clinicalStage IN ('WITHDRAWAL', 'PHASE_4') THEN 'APPROVAL' ELSE clinicalStage END), 11)) AS place
  FROM tested GROUP BY 1, 2),
genetic AS (
  SELECT DISTINCT targetId, diseaseId FROM reached
  WHERE score > 0 AND id IN (SELECT id FROM scored WHERE datatypeId = 'genetic_association'))
SELECT ['APPROVAL', 'PREAPPROVAL', 'PHASE_3', 'PHASE_2_3', 'PHASE_2', 'PHASE_1_2', 'PHASE_1', 'EARLY_PHASE_1', 'IND', 'PRECLINICAL', 'UNKNOWN'][place],
       count(*), count(g.targetId), count(g.targetId) / count(*)
FROM stages s LEFT JOIN genetic g USING (targetId, diseaseId) GROUP BY place
"""

ADVERSE_DRUG_REACTIONS = f"""
WITH idx AS ({REFERENCE_SQL["molecule_index"]}),
lut AS (SELECT lower(name) AS name, max(id) AS drugId FROM idx GROUP BY 1),
r AS (SELECT unnest(json_extract(content, '$.results[*]')) AS r FROM adverse_event_files),
d AS (
  SELECT DISTINCT r ->> '$.safetyreportid' AS report, drugId
  FROM (SELECT r, unnest(json_extract(r, '$.patient.drug[*]')) AS d FROM r) JOIN lut ON lut.name = lower(trim(d ->> '$.medicinalproduct'))
  WHERE d ->> '$.drugcharacterization' = '1' AND report IS NOT NULL),
x AS (
  SELECT DISTINCT r ->> '$.safetyreportid' AS report, lower(trim(x ->> '$.reactionmeddrapt')) AS reaction
  FROM (SELECT r, unnest(json_extract(r, '$.patient.reaction[*]')) AS x FROM r) WHERE reaction <> '' AND report IS NOT NULL),
j AS (SELECT * FROM d JOIN x USING (report)),
c AS (
  SELECT drugId, reaction, count(*) AS a,
         (SELECT count(DISTINCT report) FROM j k WHERE k.drugId = j.drugId) AS m,
         (SELECT count(DISTINCT report) FROM j k WHERE k.reaction = j.reaction) AS r,
         (SELECT count(DISTINCT report) FROM j) AS n
  FROM j GROUP BY 1, 2)
SELECT drugId, reaction, a, m, r,
       CASE WHEN a * n <= r * m THEN 0
            ELSE a * ln(a / m) + CASE WHEN r > a THEN (r - a) * ln((r - a) / (n - m)) ELSE 0 END - r * ln(r / n) END
FROM c
"""

DISEASE_GENE_COLOCALISATION = """
WITH sets AS (SELECT unnest(credible_sets) FROM study_results WHERE credible_sets IS NOT NULL),
studies AS (SELECT unnest(studies) FROM biology_records WHERE studies IS NOT NULL),
v AS (
  SELECT studyLocusId, studyId, u.l.variantId AS variantId, max(coalesce(u.l.posteriorProbability, 0)) AS p
  FROM sets, unnest(locus) AS u(l) WHERE u.l.variantId IS NOT NULL GROUP BY 1, 2, 3),
pairs AS (
  SELECT g.studyId AS ours, q.studyId AS theirs, g.studyLocusId, q.studyLocusId, sum(g.p * q.p) AS p
  FROM v g JOIN v q USING (variantId) JOIN studies a ON a.studyId = g.studyId JOIN studies b ON b.studyId = q.studyId
  WHERE a.studyType = 'gwas' AND b.studyType <> 'gwas' GROUP BY ALL)
SELECT u.d AS diseaseId, b.geneId, b.studyType, count(*), max(p)
FROM pairs JOIN studies a ON a.studyId = ours JOIN studies b ON b.studyId = theirs, unnest(list_distinct(a.diseaseIds)) AS u(d)
WHERE u.d IS NOT NULL AND b.geneId IS NOT NULL GROUP BY 1, 2, 3
"""

LITERATURE_MENTIONS = f"""
WITH e AS (
  SELECT row_number() OVER () AS row, * FROM ({validation_query(["europepmc"], "targetId, diseaseId, literature, publicationDate, textMiningSentences")})
  WHERE targetId IS NOT NULL AND diseaseId IS NOT NULL),
s AS (SELECT row, targetId, diseaseId, publicationDate, literature, u.s.section AS section, u.s.text AS text
      FROM e, unnest(textMiningSentences) AS u(s) WHERE u.s IS NOT NULL),
p AS (SELECT targetId, diseaseId, section, count(DISTINCT nullif(upper(trim(u.p)), '')) AS papers FROM s, unnest(literature) AS u(p) GROUP BY 1, 2, 3),
t AS (SELECT targetId, diseaseId, section, count(DISTINCT text) AS sentences, min(publicationDate) AS first FROM s GROUP BY 1, 2, 3)
SELECT t.targetId, t.diseaseId, t.section, sentences, coalesce(papers, 0), first
FROM t LEFT JOIN p ON p.targetId = t.targetId AND p.diseaseId = t.diseaseId AND p.section IS NOT DISTINCT FROM t.section
"""

DISCOVERY_SQL = {
}
