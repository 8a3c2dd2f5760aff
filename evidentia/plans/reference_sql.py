"""DuckDB reference SQL for the queries, used by the tests to check the Spark jobs.

Each constant is a standalone query over the raw tables registered as views
under their own names. The SQL is written independently of the Spark code
(self-joins and ``row_number`` where Spark folds arrays, recursive CTEs where
Spark loops), so agreement is evidence that both read the rules the same way.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared fragments

SHORT = "regexp_extract({c}, '[^/]*$')"

LIVE = """live AS (
  SELECT regexp_extract(id, '[^/]*$') AS sid, lbl, meta
  FROM disease_terms
  WHERE type = 'CLASS' AND NOT coalesce(meta.deprecated, false))"""

REPLACED = """rep AS (
  SELECT regexp_extract(t.id, '[^/]*$') AS sid, min(regexp_extract(u.pv.val, '[^/]*$')) AS rid
  FROM disease_terms t, unnest(t.meta.basicPropertyValues) AS u(pv)
  WHERE coalesce(t.meta.deprecated, false) AND u.pv.pred LIKE '%IAO_0100001' AND u.pv.val IS NOT NULL
  GROUP BY 1)"""

REMAPPED = f"""{REPLACED},
raw_edges AS (
  SELECT regexp_extract(sub, '[^/]*$') AS sub, pred, regexp_extract(obj, '[^/]*$') AS obj FROM disease_edges),
remapped AS (
  SELECT DISTINCT coalesce(a.rid, e.sub) AS sub, e.pred, coalesce(b.rid, e.obj) AS obj
  FROM raw_edges e LEFT JOIN rep a ON a.sid = e.sub LEFT JOIN rep b ON b.sid = e.obj
  WHERE coalesce(a.rid, e.sub) IS DISTINCT FROM coalesce(b.rid, e.obj))"""

LIVE_EDGES = f"""{LIVE},
{REMAPPED},
isa AS (
  SELECT DISTINCT sub AS child, obj AS parent FROM remapped
  WHERE pred = 'is_a' AND sub IN (SELECT sid FROM live) AND obj IN (SELECT sid FROM live))"""

CLOSURE = f"""{LIVE_EDGES},
reach(id, ancestor) AS (
  SELECT child, parent FROM isa
  UNION
  SELECT r.id, i.parent FROM reach r JOIN isa i ON i.child = r.ancestor),
closure AS (SELECT DISTINCT id, ancestor FROM reach WHERE id <> ancestor)"""

# ---------------------------------------------------------------- release statistics

EVIDENCE_COUNTS = """
SELECT datasourceId, count(*) AS evidenceCount,
       count(DISTINCT targetFromSourceId) AS distinctTargets,
       count(DISTINCT diseaseFromSourceMappedId) AS distinctDiseases
FROM evidence_raw GROUP BY datasourceId
"""

EVIDENCE_YEARS = """
SELECT releaseDate,
       CASE WHEN regexp_matches(releaseDate, '^[0-9]{4}([^0-9]|$)') THEN CAST(substr(releaseDate, 1, 4) AS INTEGER)
            ELSE 2027 END AS year,
       count(*) AS rows
FROM evidence_raw GROUP BY releaseDate
"""

SPLIT_EVIDENCE_BY_KNOWN_TARGET = """
SELECT datasourceId, targetFromSourceId, diseaseFromSourceMappedId,
       coalesce(targetFromSourceId IN (SELECT id FROM gene_targets), false) AS known
FROM evidence_raw
"""

VARIANT_ID_PARTS = """
SELECT variantId,
       string_split(variantId, '_')[1] AS chromosome,
       TRY_CAST(string_split(variantId, '_')[2] AS INTEGER) AS position,
       string_split(variantId, '_')[3] AS referenceAllele,
       string_split(variantId, '_')[4] AS alternateAllele
FROM (SELECT DISTINCT variantId FROM evidence_raw WHERE variantId IS NOT NULL)
"""

VARIANT_TSV_EXPORT = """
SELECT variantId, string_split(variantId, '_')[1] AS chromosome,
       TRY_CAST(string_split(variantId, '_')[2] AS INTEGER) AS position,
       studyId, studyLocusId, targetFromSourceId
FROM evidence_raw WHERE datasourceId = 'gwas_credible_sets' AND variantId IS NOT NULL
"""

# ---------------------------------------------------------------- gene burden

FLOOR_ZERO_PVALUES = """
WITH b AS (SELECT targetFromSourceId, diseaseFromSourceMappedId, resourceScore
           FROM evidence_raw WHERE datasourceId = 'gene_burden')
SELECT targetFromSourceId, diseaseFromSourceMappedId, resourceScore,
       CASE WHEN resourceScore = 0 THEN (SELECT min(resourceScore) FROM b WHERE resourceScore > 0)
            ELSE resourceScore END AS pValue
FROM b
"""

PVALUE_PARTS = """
WITH b AS (SELECT targetFromSourceId, diseaseFromSourceMappedId, resourceScore AS p,
                  CAST(trunc(log10(resourceScore)) AS BIGINT) - 1 AS e
           FROM evidence_raw WHERE datasourceId = 'gene_burden' AND resourceScore > 0)
SELECT targetFromSourceId, diseaseFromSourceMappedId, p AS pValue,
       round(p / pow(10, e), 3) AS pValueMantissa, e AS pValueExponent
FROM b
"""

BURDEN_BONFERRONI = """
WITH b AS (SELECT targetFromSourceId, diseaseFromSourceMappedId, resourceScore
           FROM evidence_raw WHERE datasourceId = 'gene_burden'),
n AS (SELECT 0.05 / count(DISTINCT targetFromSourceId) AS cutoff FROM b)
SELECT targetFromSourceId, diseaseFromSourceMappedId, resourceScore, cutoff
FROM b, n WHERE resourceScore IS NOT NULL AND resourceScore <= cutoff
"""

# ---------------------------------------------------------------- ontology

REMAPPED_EDGES = f"""
WITH {REMAPPED}
SELECT sub, pred, obj FROM remapped
"""

DISEASE_CLOSURE = f"""
WITH RECURSIVE {CLOSURE}
SELECT id, ancestor FROM closure
"""

TERM_PARENTS_CHILDREN = f"""
WITH {LIVE_EDGES}
SELECT l.sid AS id,
       coalesce((SELECT list(DISTINCT parent ORDER BY parent) FROM isa WHERE child = l.sid), []) AS parents,
       coalesce((SELECT list(DISTINCT child ORDER BY child) FROM isa WHERE parent = l.sid), []) AS children
FROM live l
"""

DISEASE_HIERARCHY_JSON = f"""
WITH {LIVE_EDGES}
SELECT l.sid AS id,
       coalesce((SELECT list(DISTINCT parent ORDER BY parent) FROM isa WHERE child = l.sid), []) AS parentIds,
       l.lbl AS name
FROM live l
"""

THERAPEUTIC_AREAS = f"""
WITH RECURSIVE {CLOSURE},
marked AS (SELECT sid FROM live WHERE list_contains(meta.subsets, '"therapeutic_area"')),
lineage AS (SELECT sid AS id, sid AS ancestor FROM live UNION ALL SELECT id, ancestor FROM closure)
SELECT l.sid AS id,
       (SELECT list(DISTINCT g.ancestor ORDER BY g.ancestor) FROM lineage g
        WHERE g.id = l.sid AND g.ancestor IN (SELECT sid FROM marked)) AS therapeuticAreas
FROM live l
"""

THERAPEUTIC_AREA_LABELS = f"""
WITH RECURSIVE {CLOSURE},
marked AS (SELECT sid FROM live WHERE list_contains(meta.subsets, '"therapeutic_area"')),
lineage AS (SELECT sid AS id, sid AS ancestor FROM live UNION ALL SELECT id, ancestor FROM closure),
names AS (SELECT regexp_extract(id, '[^/]*$') AS sid, lbl FROM disease_terms)
SELECT l.sid AS diseaseId,
       coalesce((SELECT list(DISTINCT n.lbl ORDER BY n.lbl) FROM lineage g JOIN names n ON n.sid = g.ancestor
                 WHERE g.id = l.sid AND g.ancestor IN (SELECT sid FROM marked) AND n.lbl IS NOT NULL), []) AS facetTherapeuticAreas
FROM live l
"""

TERM_NEIGHBOURHOOD = f"""
WITH {LIVE},
{REMAPPED},
near AS (
  SELECT obj AS id, sub AS member FROM remapped
  WHERE (pred = 'is_a' OR pred LIKE '%BFO_0000050')
    AND sub IN (SELECT sid FROM live) AND obj IN (SELECT sid FROM live)
  UNION SELECT sid, sid FROM live)
SELECT id, list(DISTINCT member ORDER BY member) AS neighbourhood FROM near GROUP BY id
"""

MERGED_DUPLICATE_TERMS = f"""
WITH {LIVE},
cand AS (
  SELECT sid AS id, lbl AS label, lower(lbl) AS k,
         CASE lower(split_part(sid, '_', 1)) WHEN 'efo' THEN 1 WHEN 'mondo' THEN 2 WHEN 'oba' THEN 3
              WHEN 'orphanet' THEN 4 WHEN 'hp' THEN 100 ELSE 99 END AS r
  FROM live WHERE lbl IS NOT NULL),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY k) AS n,
         first_value(id) OVER (PARTITION BY k ORDER BY r, id) AS winnerId
  FROM cand)
SELECT id, label, winnerId, id = winnerId AS isWinner FROM ranked WHERE n >= 2
"""

OBSOLETE_TERMS = f"""
WITH {REPLACED},
x AS (SELECT regexp_extract(id, '[^/]*$') AS sid, meta.xrefs AS xrefs FROM disease_terms)
SELECT rep.rid AS id,
       list(DISTINCT rep.sid ORDER BY rep.sid) AS obsoleteTerms,
       coalesce(list(DISTINCT xv ORDER BY xv) FILTER (WHERE xv IS NOT NULL), []) AS obsoleteXrefs
FROM rep LEFT JOIN x USING (sid)
LEFT JOIN LATERAL (SELECT unnest(list_transform(x.xrefs, lambda v: v.val)) AS xv) ON true
GROUP BY rep.rid
"""

DISEASE_SYNONYMS = f"""
WITH {LIVE},
s AS (SELECT l.sid, u.s.pred AS pred, replace(u.s.val, chr(10), '') AS val
      FROM live l, unnest(l.meta.synonyms) AS u(s))
SELECT l.sid AS id,
  coalesce((SELECT list(DISTINCT val ORDER BY val) FROM s WHERE s.sid = l.sid AND pred = 'hasExactSynonym' AND val IS NOT NULL), []) AS exactSynonyms,
  coalesce((SELECT list(DISTINCT val ORDER BY val) FROM s WHERE s.sid = l.sid AND pred = 'hasRelatedSynonym' AND val IS NOT NULL), []) AS relatedSynonyms,
  coalesce((SELECT list(DISTINCT val ORDER BY val) FROM s WHERE s.sid = l.sid AND pred = 'hasNarrowSynonym' AND val IS NOT NULL), []) AS narrowSynonyms,
  coalesce((SELECT list(DISTINCT val ORDER BY val) FROM s WHERE s.sid = l.sid AND pred = 'hasBroadSynonym' AND val IS NOT NULL), []) AS broadSynonyms
FROM live l
"""

LABELS = f"""{LIVE},
names AS (
  SELECT sid, lbl AS raw FROM live
  UNION ALL SELECT l.sid, u.s.val FROM live l, unnest(l.meta.synonyms) AS u(s)),
pairs AS (
  SELECT DISTINCT lower(trim(regexp_replace(raw, '\\s+', ' ', 'g'))) AS name, sid AS diseaseId
  FROM names WHERE raw IS NOT NULL AND lower(trim(regexp_replace(raw, '\\s+', ' ', 'g'))) <> '')"""

DISEASE_LABEL_LOOKUP = f"""
WITH {LABELS}
SELECT name, diseaseId, count(*) OVER (PARTITION BY name) AS nameCount FROM pairs
"""

# ---------------------------------------------------------------- clinical reports

REPORTS = f"""reports AS (SELECT DISTINCT ON (id) * FROM clinical_reports ORDER BY id),
{LIVE},
{REPLACED},
dlut AS (SELECT sid AS alias, sid AS diseaseId FROM live
         UNION ALL SELECT rep.sid, rep.rid FROM rep JOIN live ON live.sid = rep.rid),
items AS (
  SELECT r.id, u.d.diseaseFromSource AS dfs, dlut.diseaseId AS did
  FROM reports r, unnest(r.diseases) AS u(d) LEFT JOIN dlut ON dlut.alias = u.d.diseaseId),
remap AS (
  SELECT r.id,
    CASE WHEN r.diseases IS NULL OR len(r.diseases) = 0
              OR list_bool_or(list_transform(r.diseases, lambda d: d.diseaseFromSource IS NULL)) THEN NULL
         ELSE (SELECT list({{'diseaseFromSource': dfs, 'diseaseId': did}} ORDER BY dfs NULLS FIRST, did NULLS FIRST)
               FROM (SELECT DISTINCT dfs, did FROM items i WHERE i.id = r.id)) END AS diseases
  FROM reports r),
cur AS (SELECT r.* REPLACE (m.diseases AS diseases) FROM reports r JOIN remap m USING (id)),
drug_pairs AS (
  SELECT c.id, u.dr.drugId AS drugId FROM cur c, unnest(c.drugs) AS u(dr) WHERE u.dr.drugId IS NOT NULL),
dis_pairs AS (
  SELECT c.id, u.ds.diseaseId AS diseaseId FROM cur c, unnest(c.diseases) AS u(ds) WHERE u.ds.diseaseId IS NOT NULL),
pairs AS (SELECT a.id, a.drugId, b.diseaseId FROM drug_pairs a JOIN dis_pairs b USING (id)),
approved AS (
  SELECT DISTINCT drugId, diseaseId FROM pairs WHERE id IN (SELECT id FROM cur WHERE clinicalStage IN ('APPROVAL', 'PREAPPROVAL'))),
simple_ids AS (
  SELECT id FROM cur
  WHERE len(list_distinct(list_transform(drugs, lambda d: coalesce(d.drugFromSource, chr(1))))) = 1
    AND len(list_distinct(list_transform(diseases, lambda d: coalesce(d.diseaseFromSource, chr(1))))) = 1),
trusted AS (SELECT drugId, diseaseId FROM pairs WHERE id IN (SELECT id FROM simple_ids) UNION SELECT * FROM approved),
p4 AS (
  SELECT DISTINCT p.id FROM pairs p JOIN cur c USING (id)
  WHERE c.clinicalStage = 'PHASE_4' AND NOT EXISTS (
    SELECT 1 FROM approved a WHERE a.drugId = p.drugId AND a.diseaseId = p.diseaseId)),
uv AS (
  SELECT DISTINCT p.id FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM trusted t WHERE t.drugId = p.drugId AND t.diseaseId = p.diseaseId)),
flags AS (
  SELECT c.id,
         c.id IN (SELECT id FROM p4) AS fp4,
         c.id IN (SELECT id FROM uv) AS fuv,
         coalesce(c.primaryPurpose IN ('DEVICE_FEASIBILITY', 'DIAGNOSTIC'), false) AS fip
  FROM cur c)"""

TITLE_WORDS = "array_to_string(list_transform(string_split(lower({x}), ' '), lambda w: upper(w[1]) || w[2:]), ' ')"

TITLE = (
    "coalesce(c.officialTitle, 'Report in ' || coalesce("
    + TITLE_WORDS.format(x="replace(c.clinicalStage, '_', ' ')")
    + ", '') || ' stage for ' || coalesce(CASE WHEN len(c.drugs) = 1 THEN "
    + TITLE_WORDS.format(x="c.drugs[1].drugFromSource")
    + " ELSE len(c.drugs) || ' molecules' END, '') || ' and ' || coalesce(CASE WHEN c.diseases IS NULL THEN NULL "
    + "WHEN len(c.diseases) = 1 THEN "
    + TITLE_WORDS.format(x="c.diseases[1].diseaseFromSource")
    + " ELSE len(c.diseases) || ' diseases' END, ''))"
)

REPORT_DISEASE_REMAP = f"""
WITH {REPORTS}
SELECT id, diseases FROM cur
"""

REPORT_TITLES = f"""
WITH {REPORTS}
SELECT c.id, {TITLE} AS title FROM cur c
"""

INDIRECT_PURPOSE_FLAGS = f"""
WITH {REPORTS}
SELECT id, fip AS flagged FROM flags
"""

UNAPPROVED_PHASE4_FLAGS = f"""
WITH {REPORTS}
SELECT id, fp4 AS flagged FROM flags
"""

UNVALIDATED_INDICATION_FLAGS = f"""
WITH {REPORTS}
SELECT id, fuv AS flagged FROM flags
"""

QC_REPORTS = f"""{REPORTS},
qc AS (
  SELECT c.id, c.source, c.clinicalStage, c.drugs, c.diseases, {TITLE} AS title,
         list_sort(list_distinct(list_concat(coalesce(c.qualityControls, []),
           list_filter(['PHASE_IV_NOT_APPROVED', 'UNVALIDATED_INDICATION', 'INDIRECT_PRIMARY_PURPOSE'],
                       lambda q: (q = 'PHASE_IV_NOT_APPROVED' AND f.fp4) OR (q = 'UNVALIDATED_INDICATION' AND f.fuv)
                              OR (q = 'INDIRECT_PRIMARY_PURPOSE' AND f.fip))))) AS qualityControls,
         c.clinicalStage AS stage
  FROM cur c JOIN flags f USING (id)),
passing AS (
  SELECT * FROM qc WHERE NOT list_has_any(qualityControls, ['PHASE_IV_NOT_APPROVED', 'UNVALIDATED_INDICATION', 'INDIRECT_PRIMARY_PURPOSE'])),
stage_rank AS (
  SELECT * FROM (VALUES ('APPROVAL', 0), ('WITHDRAWAL', 0), ('PHASE_4', 0), ('PREAPPROVAL', 1), ('PHASE_3', 2),
    ('PHASE_2_3', 3), ('PHASE_2', 4), ('PHASE_1_2', 5), ('PHASE_1', 6), ('EARLY_PHASE_1', 7), ('IND', 8),
    ('PRECLINICAL', 9), ('UNKNOWN', 10)) v(stage, r)),
stage_names AS (
  SELECT * FROM (VALUES (0, 'APPROVAL'), (1, 'PREAPPROVAL'), (2, 'PHASE_3'), (3, 'PHASE_2_3'), (4, 'PHASE_2'),
    (5, 'PHASE_1_2'), (6, 'PHASE_1'), (7, 'EARLY_PHASE_1'), (8, 'IND'), (9, 'PRECLINICAL'), (10, 'UNKNOWN')) v(r, stage))"""

CLINICAL_REPORT_QC = f"""
WITH {QC_REPORTS}
SELECT id, source, clinicalStage, drugs, diseases, title, qualityControls FROM qc
"""

CLINICAL_INDICATIONS = f"""
WITH {QC_REPORTS},
pp AS (
  SELECT a.id, u.dr.drugId AS drugId, v.ds.diseaseId AS diseaseId, coalesce(s.r, 10) AS r
  FROM passing a, unnest(a.drugs) AS u(dr), unnest(a.diseases) AS v(ds)
  LEFT JOIN stage_rank s ON s.stage = a.clinicalStage
  WHERE u.dr.drugId IS NOT NULL AND v.ds.diseaseId IS NOT NULL)
SELECT drugId, diseaseId, (SELECT stage FROM stage_names n WHERE n.r = min(pp.r)) AS maxClinicalStage,
       list(DISTINCT id ORDER BY id) AS clinicalReportIds
FROM pp GROUP BY drugId, diseaseId
"""

MECH_PAIRS = """mech AS (
  SELECT DISTINCT d AS drugId, t AS targetId
  FROM (SELECT unnest(chemblIds) AS d, targets FROM drug_mechanisms) m, unnest(m.targets) AS u(t)
  WHERE d IS NOT NULL AND t IS NOT NULL)"""

CLINICAL_TARGETS = f"""
WITH {QC_REPORTS},
{MECH_PAIRS},
unfolded AS (
  SELECT * FROM (VALUES ('APPROVAL', 0), ('PHASE_4', 1), ('WITHDRAWAL', 2), ('PREAPPROVAL', 3), ('PHASE_3', 4),
    ('PHASE_2_3', 5), ('PHASE_2', 6), ('PHASE_1_2', 7), ('PHASE_1', 8), ('EARLY_PHASE_1', 9), ('IND', 10),
    ('PRECLINICAL', 11), ('UNKNOWN', 12)) v(stage, r)),
dr AS (
  SELECT a.id, u.d.drugId AS drugId, a.diseases, coalesce(s.r, 12) AS r
  FROM passing a, unnest(a.drugs) AS u(d) LEFT JOIN unfolded s ON s.stage = a.clinicalStage
  WHERE u.d.drugId IS NOT NULL),
per_drug AS (
  SELECT drugId, list(DISTINCT id ORDER BY id) AS clinicalReportIds, min(r) AS r FROM dr GROUP BY drugId),
per_drug_dis AS (
  SELECT drugId, list(DISTINCT ds ORDER BY ds.diseaseFromSource NULLS FIRST, ds.diseaseId NULLS FIRST) AS diseases
  FROM (SELECT drugId, unnest(diseases) AS ds FROM dr) GROUP BY drugId)
SELECT sha256(m.drugId || m.targetId) AS id, m.drugId, m.targetId, coalesce(d.diseases, []) AS diseases,
       p.clinicalReportIds, (SELECT stage FROM unfolded u WHERE u.r = p.r) AS maxClinicalStage
FROM mech m JOIN per_drug p USING (drugId) LEFT JOIN per_drug_dis d USING (drugId)
"""

CLINICAL_PRECEDENCE_EVIDENCE = f"""
WITH {QC_REPORTS},
{MECH_PAIRS},
pp AS (
  SELECT DISTINCT a.id AS clinicalReportId, v.ds.diseaseId AS diseaseId, u.dr.drugId AS drugId, a.clinicalStage
  FROM passing a, unnest(a.drugs) AS u(dr), unnest(a.diseases) AS v(ds)
  WHERE u.dr.drugId IS NOT NULL AND v.ds.diseaseId IS NOT NULL)
SELECT DISTINCT pp.clinicalReportId, pp.diseaseId, pp.drugId, m.targetId,
       'clinical_precedence' AS datasourceId, 'known_drug' AS datatypeId, pp.clinicalStage,
       CASE pp.clinicalStage WHEN 'APPROVAL' THEN 1.0 WHEN 'PHASE_4' THEN 1.0 WHEN 'WITHDRAWAL' THEN 1.0
         WHEN 'PREAPPROVAL' THEN 0.8 WHEN 'PHASE_3' THEN 0.7 WHEN 'PHASE_2_3' THEN 0.5 WHEN 'PHASE_2' THEN 0.2
         WHEN 'PHASE_1_2' THEN 0.15 WHEN 'PHASE_1' THEN 0.1 WHEN 'EARLY_PHASE_1' THEN 0.05 WHEN 'IND' THEN 0.05
         ELSE 0.01 END::DOUBLE AS score,
       'protect' AS directionOnTrait
FROM pp JOIN mech m USING (drugId)
"""

BEST_STAGE_PER_DRUG = """
WITH ranks AS (
  SELECT * FROM (VALUES ('APPROVAL', 0), ('WITHDRAWAL', 0), ('PHASE_4', 0), ('PREAPPROVAL', 1), ('PHASE_3', 2),
    ('PHASE_2_3', 3), ('PHASE_2', 4), ('PHASE_1_2', 5), ('PHASE_1', 6), ('EARLY_PHASE_1', 7), ('IND', 8),
    ('PRECLINICAL', 9), ('UNKNOWN', 10)) v(stage, r)),
names AS (
  SELECT * FROM (VALUES (0, 'APPROVAL'), (1, 'PREAPPROVAL'), (2, 'PHASE_3'), (3, 'PHASE_2_3'), (4, 'PHASE_2'),
    (5, 'PHASE_1_2'), (6, 'PHASE_1'), (7, 'EARLY_PHASE_1'), (8, 'IND'), (9, 'PRECLINICAL'), (10, 'UNKNOWN')) v(r, stage)),
d AS (
  SELECT u.dr.drugId AS drugId, coalesce(k.r, 10) AS r
  FROM clinical_reports c, unnest(c.drugs) AS u(dr) LEFT JOIN ranks k ON k.stage = c.clinicalStage
  WHERE u.dr.drugId IS NOT NULL)
SELECT drugId, (SELECT stage FROM names n WHERE n.r = min(d.r)) AS maximumClinicalStage FROM d GROUP BY drugId
"""

DRUG_INDICATIONS = """
WITH ranks AS (
  SELECT * FROM (VALUES ('APPROVAL', 0), ('WITHDRAWAL', 0), ('PHASE_4', 0), ('PREAPPROVAL', 1), ('PHASE_3', 2),
    ('PHASE_2_3', 3), ('PHASE_2', 4), ('PHASE_1_2', 5), ('PHASE_1', 6), ('EARLY_PHASE_1', 7), ('IND', 8),
    ('PRECLINICAL', 9), ('UNKNOWN', 10)) v(stage, r)),
names AS (
  SELECT * FROM (VALUES (0, 'APPROVAL'), (1, 'PREAPPROVAL'), (2, 'PHASE_3'), (3, 'PHASE_2_3'), (4, 'PHASE_2'),
    (5, 'PHASE_1_2'), (6, 'PHASE_1'), (7, 'EARLY_PHASE_1'), (8, 'IND'), (9, 'PRECLINICAL'), (10, 'UNKNOWN')) v(r, stage)),
pp AS (
  SELECT u.dr.drugId AS drugId, v.ds.diseaseId AS diseaseId, coalesce(k.r, 10) AS r
  FROM clinical_reports c, unnest(c.drugs) AS u(dr), unnest(c.diseases) AS v(ds)
  LEFT JOIN ranks k ON k.stage = c.clinicalStage
  WHERE u.dr.drugId IS NOT NULL AND v.ds.diseaseId IS NOT NULL),
best AS (SELECT drugId, diseaseId, min(r) AS r FROM pp GROUP BY ALL),
dn AS (SELECT regexp_extract(id, '[^/]*$') AS diseaseId, lower(trim(lbl)) AS diseaseName FROM disease_terms)
SELECT b.drugId,
       list({'diseaseId': b.diseaseId, 'diseaseName': dn.diseaseName, 'maxClinicalStage': n.stage}
            ORDER BY b.diseaseId) AS indications
FROM best b LEFT JOIN dn USING (diseaseId) JOIN names n ON n.r = b.r
GROUP BY b.drugId
"""

MAP_REPORT_DISEASE_LABELS = f"""
WITH {LABELS},
reports AS (SELECT DISTINCT ON (id) * FROM clinical_reports ORDER BY id),
items AS (
  SELECT r.id, g.i, r.diseases[g.i].diseaseFromSource AS diseaseFromSource, r.diseases[g.i].diseaseId AS diseaseId
  FROM reports r, generate_series(1, len(r.diseases)) AS g(i)),
m AS (
  SELECT i.id, i.i, p.diseaseId AS mappedId FROM items i
  JOIN pairs p ON p.name = lower(trim(regexp_replace(i.diseaseFromSource, '\\s+', ' ', 'g')))
  UNION
  SELECT i.id, i.i, i.diseaseId FROM items i WHERE i.diseaseId IN (SELECT sid FROM live))
SELECT items.id, items.diseaseFromSource, items.diseaseId, m.mappedId
FROM items LEFT JOIN m USING (id, i)
"""

# ---------------------------------------------------------------- molecules

MOLECULE_SYNONYMS_SPLIT = """
SELECT molecule_chembl_id AS id,
  coalesce(list_sort(list_distinct(list_transform(list_filter(molecule_synonyms,
      lambda s: upper(s.syn_type) = 'TRADE_NAME' AND s.molecule_synonym IS NOT NULL), lambda s: s.molecule_synonym))), []) AS tradeNames,
  coalesce(list_sort(list_distinct(list_transform(list_filter(molecule_synonyms,
      lambda s: coalesce(upper(s.syn_type) <> 'TRADE_NAME', true) AND s.molecule_synonym IS NOT NULL), lambda s: s.molecule_synonym))), []) AS synonyms
FROM molecules
"""

MOLECULE_CROSS_REFERENCES = """
WITH x AS (SELECT molecule_chembl_id AS id, u.x.xref_src AS source, u.x.xref_id AS xid
           FROM molecules, unnest(cross_references) AS u(x)),
g AS (SELECT id, source, list(xid ORDER BY xid NULLS LAST) AS ids FROM x GROUP BY id, source)
SELECT id, list({'source': source, 'ids': ids} ORDER BY source NULLS LAST) AS crossReferences FROM g GROUP BY id
"""

MOLECULE_HIERARCHY_CHILDREN = """
SELECT molecule_hierarchy.parent_chembl_id AS id, list(DISTINCT molecule_chembl_id ORDER BY molecule_chembl_id) AS childChemblIds
FROM molecules
WHERE molecule_hierarchy.parent_chembl_id IS NOT NULL AND molecule_hierarchy.parent_chembl_id <> molecule_chembl_id
GROUP BY 1
"""

MOLECULE_INDEX = f"""
WITH syn AS ({MOLECULE_SYNONYMS_SPLIT}),
xr AS ({MOLECULE_CROSS_REFERENCES}),
ch AS ({MOLECULE_HIERARCHY_CHILDREN})
SELECT m.molecule_chembl_id AS id,
       coalesce(m.pref_name, syn.synonyms[1], m.molecule_chembl_id) AS name,
       coalesce(m.molecule_type, 'Unknown') AS drugType,
       m.molecule_structures.canonical_smiles AS canonicalSmiles,
       m.molecule_structures.standard_inchi_key AS inchiKey,
       CASE WHEN m.molecule_hierarchy.parent_chembl_id <> m.molecule_chembl_id THEN m.molecule_hierarchy.parent_chembl_id END AS parentId,
       syn.tradeNames, syn.synonyms, xr.crossReferences, ch.childChemblIds
FROM molecules m JOIN syn ON syn.id = m.molecule_chembl_id
LEFT JOIN xr ON xr.id = m.molecule_chembl_id LEFT JOIN ch ON ch.id = m.molecule_chembl_id
"""

RESOLVE_DRUG_NAMES = f"""
WITH idx AS ({MOLECULE_INDEX}),
lut AS (SELECT lower(name) AS name, max(id) AS drugId FROM idx GROUP BY 1),
names AS (SELECT DISTINCT u.d.drugFromSource AS drugFromSource FROM clinical_reports, unnest(drugs) AS u(d)
          WHERE u.d.drugFromSource IS NOT NULL)
SELECT n.drugFromSource, l.drugId FROM names n LEFT JOIN lut l ON l.name = lower(n.drugFromSource)
"""

MECHANISM_REFERENCES = """
WITH k AS (
  SELECT row_number() OVER () AS rid, mechanismOfAction, actionType, targetName, targetType,
         list_sort(list_distinct(chemblIds)) AS chemblIds,
         CASE WHEN targets IS NULL THEN NULL ELSE list_sort(list_distinct(targets)) END AS targets, "references"
  FROM drug_mechanisms),
g AS (
  SELECT mechanismOfAction, actionType, targetName, targetType, chemblIds, targets, list(rid) AS rids
  FROM k GROUP BY ALL),
r AS (
  SELECT g.mechanismOfAction, g.actionType, g.targetName, g.targetType, g.chemblIds, g.targets, u.ref.source AS source,
         u.ref.ids AS ids, u.ref.urls AS urls
  FROM g JOIN k ON list_contains(g.rids, k.rid), unnest(k."references") AS u(ref)),
s AS (
  SELECT mechanismOfAction, actionType, targetName, targetType, chemblIds, targets, source,
         coalesce(list_sort(list_distinct(flatten(list(coalesce(ids, []))))), []) AS ids,
         coalesce(list_sort(list_distinct(flatten(list(coalesce(urls, []))))), []) AS urls
  FROM r GROUP BY ALL),
refs AS (
  SELECT mechanismOfAction, actionType, targetName, targetType, chemblIds, targets,
         list({'source': source, 'ids': ids, 'urls': urls} ORDER BY source NULLS LAST) AS "references"
  FROM s GROUP BY ALL)
SELECT g.mechanismOfAction, g.actionType, g.targetName, g.targetType, g.chemblIds, g.targets,
       coalesce(refs."references", []) AS "references"
FROM g LEFT JOIN refs ON g.mechanismOfAction IS NOT DISTINCT FROM refs.mechanismOfAction
  AND g.actionType IS NOT DISTINCT FROM refs.actionType AND g.targetName IS NOT DISTINCT FROM refs.targetName
  AND g.targetType IS NOT DISTINCT FROM refs.targetType AND g.chemblIds IS NOT DISTINCT FROM refs.chemblIds
  AND g.targets IS NOT DISTINCT FROM refs.targets
"""

# ---------------------------------------------------------------- targets

CANCER_GENE_ROLES = """
WITH m AS (
  SELECT id, list_transform(coalesce(hallmarks.attributes, []), lambda a:
    CASE WHEN contains(lower(a.description), 'oncogene') AND contains(lower(a.description), 'tsg') THEN 'bivalent'
         WHEN contains(lower(a.description), 'oncogene') THEN 'oncogene'
         WHEN contains(lower(a.description), 'tsg') THEN 'tsg' END) AS marks
  FROM gene_targets)
SELECT id AS targetId,
  CASE WHEN list_contains(marks, 'bivalent') OR (list_contains(marks, 'oncogene') AND list_contains(marks, 'tsg')) THEN 'bivalent'
       WHEN list_contains(marks, 'oncogene') THEN 'oncogene'
       WHEN list_contains(marks, 'tsg') THEN 'tsg' END AS role
FROM m
"""

TARGET_CLASS_FACETS = """
WITH e AS (
  SELECT g.id AS targetId, u.c.id AS cid, u.c.level AS level, u.c.label AS label
  FROM gene_targets g, unnest(g.targetClass) AS u(c) WHERE u.c.level IN ('l1', 'l2')),
per AS (
  SELECT targetId, cid, list(label ORDER BY level, label NULLS FIRST) AS labels FROM e GROUP BY ALL),
f AS (
  SELECT targetId, list({'l1': labels[1], 'l2': labels[2]} ORDER BY cid) AS facetClasses FROM per GROUP BY targetId)
SELECT g.id AS targetId, f.facetClasses FROM gene_targets g LEFT JOIN f ON f.targetId = g.id
"""

TRACTABILITY_FACETS = """
SELECT id AS targetId,
  list_transform(list_filter(tractability, lambda t: t.modality = 'SM' AND coalesce(t.value, false)), lambda t: t.id) AS facetTractabilitySmallmolecule,
  list_transform(list_filter(tractability, lambda t: t.modality = 'AB' AND coalesce(t.value, false)), lambda t: t.id) AS facetTractabilityAntibody,
  list_transform(list_filter(tractability, lambda t: t.modality = 'PR' AND coalesce(t.value, false)), lambda t: t.id) AS facetTractabilityProtac,
  list_transform(list_filter(tractability, lambda t: t.modality = 'OC' AND coalesce(t.value, false)), lambda t: t.id) AS facetTractabilityOthermodalities
FROM gene_targets
"""

REFERENCE_SQL: dict[str, str] = {
    "evidence_years": EVIDENCE_YEARS,
    "split_evidence_by_known_target": SPLIT_EVIDENCE_BY_KNOWN_TARGET,
    "variant_id_parts": VARIANT_ID_PARTS,
    "variant_tsv_export": VARIANT_TSV_EXPORT,
    "floor_zero_pvalues": FLOOR_ZERO_PVALUES,
    "pvalue_parts": PVALUE_PARTS,
    "burden_bonferroni": BURDEN_BONFERRONI,
    "remapped_edges": REMAPPED_EDGES,
    "disease_closure": DISEASE_CLOSURE,
    "term_parents_children": TERM_PARENTS_CHILDREN,
    "disease_hierarchy_json": DISEASE_HIERARCHY_JSON,
    "therapeutic_areas": THERAPEUTIC_AREAS,
    "therapeutic_area_labels": THERAPEUTIC_AREA_LABELS,
    "term_neighbourhood": TERM_NEIGHBOURHOOD,
    "merged_duplicate_terms": MERGED_DUPLICATE_TERMS,
    "obsolete_terms": OBSOLETE_TERMS,
    "disease_synonyms": DISEASE_SYNONYMS,
    "disease_label_lookup": DISEASE_LABEL_LOOKUP,
    "report_disease_remap": REPORT_DISEASE_REMAP,
    "report_titles": REPORT_TITLES,
    "indirect_purpose_flags": INDIRECT_PURPOSE_FLAGS,
    "unapproved_phase4_flags": UNAPPROVED_PHASE4_FLAGS,
    "unvalidated_indication_flags": UNVALIDATED_INDICATION_FLAGS,
    "clinical_report_qc": CLINICAL_REPORT_QC,
    "clinical_indications": CLINICAL_INDICATIONS,
    "clinical_targets": CLINICAL_TARGETS,
    "clinical_precedence_evidence": CLINICAL_PRECEDENCE_EVIDENCE,
    "best_stage_per_drug": BEST_STAGE_PER_DRUG,
    "drug_indications": DRUG_INDICATIONS,
    "map_report_disease_labels": MAP_REPORT_DISEASE_LABELS,
    "molecule_synonyms_split": MOLECULE_SYNONYMS_SPLIT,
    "molecule_cross_references": MOLECULE_CROSS_REFERENCES,
    "molecule_hierarchy_children": MOLECULE_HIERARCHY_CHILDREN,
    "molecule_index": MOLECULE_INDEX,
    "resolve_drug_names": RESOLVE_DRUG_NAMES,
    "mechanism_references": MECHANISM_REFERENCES,
    "cancer_gene_roles": CANCER_GENE_ROLES,
    "target_class_facets": TARGET_CLASS_FACETS,
    "tractability_facets": TRACTABILITY_FACETS,
}

# ---------------------------------------------------------------- evidence validation


def _pv(p: str, a: float, b: float, lo: float, hi: float) -> str:
    """Log-linear p-value score in DuckDB SQL, clamped; null for null or non-positive p."""
    import math

    la, lb = math.log10(a), math.log10(b)
    return (
        f"CASE WHEN {p} IS NULL OR {p} <= 0 THEN NULL ELSE "
        f"least(greatest(({hi} - {lo}) * (log10({p}) - ({la!r})) / (({lb!r}) - ({la!r})) + {lo}, {lo}), {hi}) END"
    )


# Per provider: score expression and the id fields after the four common ones (DuckDB SQL).
VALIDATION_RULES = {
    "europepmc": ("CASE WHEN resourceScore IS NOT NULL THEN least(resourceScore / 100, 1) END", ["literature"]),
    "gwas_credible_sets": ("resourceScore", ["studyLocusId"]),
    "eva": (
        "coalesce(list_max(list_transform(clinicalSignificances, lambda x: coalesce(CASE x"
        " WHEN 'pathogenic' THEN 0.9 WHEN 'protective' THEN 0.9 WHEN 'drug response' THEN 0.9"
        " WHEN 'association' THEN 0.9 WHEN 'confers sensitivity' THEN 0.9 WHEN 'likely pathogenic' THEN 0.7"
        " WHEN 'risk factor' THEN 0.5 WHEN 'affects' THEN 0.5 WHEN 'established risk allele' THEN 0.5"
        " WHEN 'other' THEN 0.3 WHEN 'uncertain significance' THEN 0.3 WHEN 'uncertain risk allele' THEN 0.3"
        " WHEN 'conflicting interpretations of pathogenicity' THEN 0.3 WHEN 'conflicting data from submitters' THEN 0.3"
        " WHEN 'low penetrance' THEN 0.3 WHEN 'likely risk allele' THEN 0.3 ELSE 0 END, 0))), 0)"
        " + CASE confidence WHEN 'practice guideline' THEN 0.1 WHEN 'reviewed by expert panel' THEN 0.07"
        " WHEN 'criteria provided, multiple submitters, no conflicts' THEN 0.05"
        " WHEN 'criteria provided, conflicting interpretations' THEN 0.02"
        " WHEN 'criteria provided, single submitter' THEN 0.02 ELSE 0 END",
        ["studyId", "variantId"],
    ),
    "gene_burden": (_pv("resourceScore", 1e-7, 1e-17, 0.25, 1.0), ["ancestryId", "diseaseFromSource", "statisticalMethod"]),
    "clingen": (
        "CASE confidence WHEN 'Definitive' THEN 1 WHEN 'Strong' THEN 1 WHEN 'Moderate' THEN 0.5 WHEN 'Limited' THEN 0.01"
        " WHEN 'Disputed' THEN 0.01 WHEN 'Refuted' THEN 0.01 WHEN 'No Known Disease Relationship' THEN 0.01 END",
        ["diseaseFromSource", "studyId"],
    ),
    "impc": ("resourceScore / 100", ["diseaseFromSource"]),
    "orphanet": ("CASE confidence WHEN 'Assessed' THEN 1 WHEN 'Not yet assessed' THEN 0.5 END", []),
    "intogen": (_pv("resourceScore", 0.1, 1e-10, 0.25, 1.0), []),
    "cancer_gene_census": ("resourceScore", []),
    "crispr_screen": (_pv("resourceScore", 0.5, 0.005, 0.0, 1.0), ["studyId"]),
    "uniprot_literature": ("CASE confidence WHEN 'high' THEN 1 WHEN 'medium' THEN 0.5 END", ["diseaseFromSource"]),
}

TRAIT_RULES = {
    "eva": (
        "CASE WHEN regexp_matches(array_to_string(clinicalSignificances, ''), '(?i)pathogenic')"
        " AND regexp_matches(array_to_string(clinicalSignificances, ''), '(?i)protect') THEN NULL"
        " WHEN regexp_matches(array_to_string(clinicalSignificances, ''), '(?i)pathogenic') THEN 'risk'"
        " WHEN regexp_matches(array_to_string(clinicalSignificances, ''), '(?i)protect') THEN 'protect' END"
    ),
    "gene_burden": (
        "CASE WHEN oddsRatio > 1 THEN 'risk' WHEN oddsRatio < 1 THEN 'protect'"
        " WHEN beta > 0 THEN 'risk' WHEN beta < 0 THEN 'protect' END"
    ),
    "impc": "CASE WHEN diseaseId IS NOT NULL THEN 'risk' END",
    "orphanet": "CASE WHEN diseaseId IS NOT NULL THEN 'risk' END",
    "intogen": "CASE WHEN diseaseId IS NOT NULL THEN 'risk' END",
    "cancer_gene_census": "CASE WHEN diseaseId IS NOT NULL THEN 'risk' END",
}

TARGET_RULES = {
    "gene_burden": "'LoF'",
    "impc": "CASE WHEN diseaseId IS NOT NULL THEN 'LoF' END",
    "cancer_gene_census": "CASE targetRole WHEN 'oncogene' THEN 'GoF' WHEN 'tsg' THEN 'LoF' END",
}

RAW_SCALARS = [
    "ancestryId", "beta", "confidence", "curationDate", "datasourceId", "datatypeId", "diseaseFromSource",
    "diseaseFromSourceMappedId", "oddsRatio", "pValueExponent", "pValueMantissa", "releaseDate", "resourceScore",
    "statisticalMethod", "studyId", "studyLocusId", "targetFromSourceId", "variantId",
]


def _text(c: str) -> str:
    if c == "literature":
        return "coalesce('[' || array_to_string(list_transform(literature, lambda x: coalesce(x, 'null')), ', ') || ']', 'null')"
    return f"coalesce(CAST({c} AS VARCHAR), 'null')"


def _case(sources: list[str], rules: dict[str, str]) -> str:
    branches = " ".join(f"WHEN '{s}' THEN {rules[s]}" for s in sources if s in rules)
    return f"CASE datasourceId {branches} END" if branches else "NULL"


def validation_sql(sources: list[str]) -> str:
    """All rows of the listed providers, validated and flagged, as DuckDB SQL (one CTE chain)."""
    listed = ", ".join(f"'{s}'" for s in sources)
    ids = " ".join(
        f"WHEN '{s}' THEN sha1({' || '.join(_text(c) for c in ['targetId', 'targetFromSourceId', 'diseaseId', 'datasourceId'] + VALIDATION_RULES[s][1])})"
        for s in sources
    )
    scalars = sorted(RAW_SCALARS + ["targetId", "diseaseId", "publicationDate", "evidenceDate", "score"])
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in scalars)
    return f"""
roles AS ({CANCER_GENE_ROLES}),
ev AS (SELECT row_number() OVER () AS rid, * FROM evidence_raw WHERE datasourceId IN ({listed})),
glut AS (
  SELECT DISTINCT a.alias, a.gid, a.biotype, roles.role FROM (
    SELECT id AS alias, id AS gid, biotype FROM gene_targets
    UNION ALL SELECT approvedSymbol, id, biotype FROM gene_targets
    UNION ALL SELECT unnest(list_transform(proteinIds, lambda p: p.id)), id, biotype FROM gene_targets) a
  LEFT JOIN roles ON roles.targetId = a.gid
  WHERE a.alias IS NOT NULL),
{LIVE},
{REPLACED},
dlut AS (SELECT sid AS alias, sid AS diseaseId FROM live
         UNION ALL SELECT rep.sid, rep.rid FROM rep JOIN live ON live.sid = rep.rid),
refs AS (
  SELECT ref, min(firstPublicationDate) AS d FROM (
    SELECT unnest([pmid, id, pmcid]) AS ref, firstPublicationDate FROM literature_index
    WHERE source IN ('MED', 'PPR', 'AGR')) WHERE ref IS NOT NULL GROUP BY ref),
pub AS (
  SELECT x.rid, min(refs.d) AS publicationDate
  FROM (SELECT rid, upper(trim(unnest(literature))) AS ref FROM ev) x JOIN refs USING (ref) GROUP BY x.rid),
res AS (
  SELECT ev.*, g.gid AS targetId, g.biotype, g.role AS targetRole, d.diseaseId, pub.publicationDate
  FROM ev LEFT JOIN glut g ON g.alias = ev.targetFromSourceId
  LEFT JOIN dlut d ON d.alias = ev.diseaseFromSourceMappedId LEFT JOIN pub USING (rid)),
sc AS (
  SELECT *, least(publicationDate, curationDate, releaseDate) AS evidenceDate,
         CAST({_case(sources, {s: VALIDATION_RULES[s][0] for s in sources})} AS DOUBLE) AS score,
         {_case(sources, TRAIT_RULES)} AS directionOnTrait,
         {_case(sources, TARGET_RULES)} AS directionOnTarget,
         CASE datasourceId {ids} END AS id
  FROM res),
fl AS (
  SELECT *, list_filter([CASE WHEN targetId IS NULL THEN 'No valid target' END,
                         CASE WHEN diseaseId IS NULL THEN 'No valid disease' END,
                         CASE WHEN score IS NULL OR score < 0 OR score > 1 THEN 'No valid score' END],
                        lambda f: f IS NOT NULL) AS flags
  FROM sc),
dup AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY len(flags), score DESC NULLS LAST,
                                    evidenceDate ASC NULLS LAST, {order}) AS rn
  FROM fl),
validated AS (
  SELECT * REPLACE (
           CASE WHEN length(variantId) > 300 THEN
             CASE WHEN regexp_matches(variantId, '^[^_]+_[^_]+_')
                  THEN 'OTVAR_' || split_part(variantId, '_', 1) || '_' || split_part(variantId, '_', 2) || '_' || md5(variantId)
                  ELSE 'OTVAR_' || md5(variantId) END
           ELSE variantId END AS variantId),
         list_sort(flags || CASE WHEN rn > 1 THEN ['Duplicated'] ELSE [] END) AS qualityControls
  FROM dup)"""


SCORED_SOURCES_SQL = [
    "europepmc", "gwas_credible_sets", "eva", "gene_burden", "clingen", "impc", "orphanet", "intogen",
    "cancer_gene_census", "crispr_screen", "uniprot_literature",
]


def validation_query(sources: list[str], columns: str) -> str:
    return f"WITH {validation_sql(sources)}\nSELECT {columns} FROM validated"


VALIDATE_LITERATURE_EVIDENCE = validation_query(
    ["europepmc"],
    "id, datasourceId, datatypeId, targetFromSourceId, targetId, diseaseFromSourceMappedId, diseaseId, literature, "
    "score, publicationDate, evidenceDate, qualityControls",
)
VALIDATE_GWAS_EVIDENCE = validation_query(
    ["gwas_credible_sets"],
    "id, datasourceId, targetId, diseaseId, studyLocusId, variantId, score, evidenceDate, qualityControls",
)
VALIDATE_VARIANT_EVIDENCE = validation_query(
    ["eva"], "id, targetId, diseaseId, variantId, score, directionOnTrait, qualityControls"
)
VALIDATE_GENE_BURDEN_EVIDENCE = validation_query(
    ["gene_burden"],
    "id, targetId, diseaseId, score, directionOnTarget, directionOnTrait, pValueMantissa, pValueExponent, qualityControls",
)
VALIDATE_CURATED_EVIDENCE = validation_query(
    ["clingen"], "id, targetId, diseaseId, confidence, score, evidenceDate, qualityControls"
)
VALIDATE_ANIMAL_MODEL_EVIDENCE = validation_query(
    ["impc"], "id, targetId, diseaseId, score, directionOnTrait, directionOnTarget, qualityControls"
)
VALIDATE_RARE_DISEASE_EVIDENCE = validation_query(["orphanet"], "id, targetId, diseaseId, score, directionOnTrait, qualityControls")
VALIDATE_SOMATIC_EVIDENCE = validation_query(
    ["intogen", "cancer_gene_census"],
    "id, datasourceId, targetId, diseaseId, score, directionOnTrait, directionOnTarget, qualityControls",
)
VALIDATE_SCREEN_EVIDENCE = validation_query(["crispr_screen"], "id, targetId, diseaseId, studyId, score, qualityControls")
VALIDATE_PROTEIN_LITERATURE_EVIDENCE = validation_query(
    ["uniprot_literature"], "id, targetId, diseaseId, confidence, score, qualityControls"
)

SCORED = f"""{validation_sql(SCORED_SOURCES_SQL)},
scored AS (
  SELECT id, datasourceId, datatypeId, targetId, diseaseId, score, evidenceDate,
         CASE WHEN regexp_matches(evidenceDate, '^[0-9]{{4}}([^0-9]|$)') THEN CAST(substr(evidenceDate, 1, 4) AS INTEGER)
              ELSE 2027 END AS year
  FROM validated WHERE len(qualityControls) = 0),
scored_rows AS (SELECT * FROM scored WHERE year <= 2027)"""

SCORED_EVIDENCE = f"""
WITH {SCORED}
SELECT id, datasourceId, datatypeId, targetId, diseaseId, score, evidenceDate, year FROM scored_rows
"""

# ---------------------------------------------------------------- association scoring

H1000_SQL = "1.64393456668156"

SOURCE_HARMONIC_SUMS = f"""
WITH {SCORED},
r AS (SELECT datasourceId, targetId, diseaseId, score,
             row_number() OVER (PARTITION BY datasourceId, targetId, diseaseId ORDER BY score DESC) AS k
      FROM scored_rows WHERE score > 0)
SELECT datasourceId, targetId, diseaseId,
       sum(CASE WHEN k <= 50 THEN score / (k * k) ELSE 0 END) AS harmonicSum,
       sum(CASE WHEN k <= 50 THEN score / (k * k) ELSE 0 END) / {H1000_SQL} AS normalisedScore,
       count(*) AS evidenceCount
FROM r GROUP BY ALL
"""

UNCAPPED_PAIR_HARMONIC_SUMS = f"""
WITH {SCORED},
r AS (SELECT targetId, diseaseId, score,
             row_number() OVER (PARTITION BY targetId, diseaseId ORDER BY score DESC) AS k
      FROM scored_rows WHERE score IS NOT NULL)
SELECT targetId, diseaseId, sum(score / (k * k)) / {H1000_SQL} AS score, count(*) AS scoreCount FROM r GROUP BY ALL
"""

TOP_EVIDENCE_SCORES = f"""
WITH {SCORED}
SELECT targetId, diseaseId, list(score ORDER BY score DESC)[1:50] AS topScores, count(*) AS scoreCount
FROM scored_rows WHERE score > 0 GROUP BY ALL
"""

BEST_EVIDENCE_PER_PAIR = f"""
WITH {SCORED}
SELECT id, datasourceId, targetId, diseaseId, score, year FROM (
  SELECT *, max(score) OVER (PARTITION BY targetId, diseaseId) AS best FROM scored_rows) WHERE score = best
"""

SOURCE_SCORES = """pos AS (SELECT datasourceId, datatypeId, targetId, diseaseId, year, score FROM {src} WHERE score > 0),
gy AS (SELECT datasourceId, targetId, diseaseId, year, count(*) AS c FROM pos GROUP BY ALL),
gdt AS (SELECT datasourceId, targetId, diseaseId, min(datatypeId) AS datatypeId FROM pos GROUP BY ALL),
cum AS (
  SELECT g.datasourceId, g.targetId, g.diseaseId, g.year, g.c, p.score,
         row_number() OVER (PARTITION BY g.datasourceId, g.targetId, g.diseaseId, g.year ORDER BY p.score DESC) AS k
  FROM gy g JOIN pos p ON p.datasourceId = g.datasourceId
    AND p.targetId = g.targetId AND p.diseaseId = g.diseaseId AND p.year <= g.year),
ss AS (
  SELECT cum.datasourceId, gdt.datatypeId, cum.targetId, cum.diseaseId, cum.year, any_value(c) AS yearlyEvidenceCount,
         sum(CASE WHEN k <= 50 THEN score / (k * k) ELSE 0 END) / 1.64393456668156 AS associationScore
  FROM cum JOIN gdt USING (datasourceId, targetId, diseaseId) GROUP BY ALL),
src AS (
  SELECT ss.*, w.weight, w.datatypeId AS wdt FROM ss JOIN datasource_weights w USING (datasourceId)),
ov_latest AS (
  SELECT py.targetId, py.diseaseId, py.year, s.datasourceId,
         arg_max(s.associationScore, s.year) * any_value(s.weight) AS v
  FROM (SELECT DISTINCT targetId, diseaseId, year FROM src) py
  JOIN src s ON s.targetId = py.targetId AND s.diseaseId = py.diseaseId AND s.year <= py.year GROUP BY ALL),
ov_ranked AS (SELECT *, row_number() OVER (PARTITION BY targetId, diseaseId, year ORDER BY v DESC) AS k FROM ov_latest),
ov_counts AS (SELECT targetId, diseaseId, year, sum(yearlyEvidenceCount) AS c FROM src GROUP BY ALL),
ov AS (
  SELECT r.targetId, r.diseaseId, r.year,
         sum(CASE WHEN r.k <= 50 THEN r.v / (r.k * r.k) ELSE 0 END) / 1.64393456668156 AS associationScore,
         coalesce(any_value(c.c), 0) AS yearlyEvidenceCount
  FROM ov_ranked r LEFT JOIN ov_counts c USING (targetId, diseaseId, year) GROUP BY ALL),
hn AS (SELECT i AS n, sum(1.0 / (i * i)) OVER (ORDER BY i) AS h FROM range(1, 200) t(i)),
dt_latest AS (
  SELECT py.targetId, py.diseaseId, py.wdt, py.year, s.datasourceId, arg_max(s.associationScore, s.year) AS v
  FROM (SELECT DISTINCT targetId, diseaseId, wdt, year FROM src) py
  JOIN src s ON s.targetId = py.targetId AND s.diseaseId = py.diseaseId AND s.wdt = py.wdt AND s.year <= py.year
  GROUP BY ALL),
dt_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY targetId, diseaseId, wdt, year ORDER BY v DESC) AS k,
         count(*) OVER (PARTITION BY targetId, diseaseId, wdt, year) AS n
  FROM dt_latest),
dt_counts AS (SELECT targetId, diseaseId, wdt, year, sum(yearlyEvidenceCount) AS c FROM src GROUP BY ALL),
dt AS (
  SELECT r.targetId, r.diseaseId, r.wdt AS datatypeId, r.year,
         sum(CASE WHEN r.k <= 50 THEN r.v / (r.k * r.k) ELSE 0 END) / any_value(hn.h) AS associationScore,
         coalesce(any_value(c.c), 0) AS yearlyEvidenceCount
  FROM dt_ranked r JOIN hn ON hn.n = r.n LEFT JOIN dt_counts c USING (targetId, diseaseId, wdt, year)
  GROUP BY r.targetId, r.diseaseId, r.wdt, r.year)"""

SOURCE_SCORES_BY_YEAR = f"""
WITH {SCORED},
{SOURCE_SCORES.format(src="scored_rows")}
SELECT datasourceId, datatypeId, targetId, diseaseId, year, associationScore, yearlyEvidenceCount,
       'datasourceId' AS aggregationType, datasourceId AS aggregationValue
FROM ss
"""

OVERALL_SCORES_BY_YEAR = f"""
WITH {SCORED},
{SOURCE_SCORES.format(src="scored_rows")}
SELECT targetId, diseaseId, year, associationScore, yearlyEvidenceCount, 'overall' AS aggregationType,
       'None' AS aggregationValue
FROM ov
"""

DATATYPE_SCORES_BY_YEAR = f"""
WITH {SCORED},
{SOURCE_SCORES.format(src="scored_rows")}
SELECT targetId, diseaseId, datatypeId, year, associationScore, yearlyEvidenceCount, 'datatypeId' AS aggregationType,
       datatypeId AS aggregationValue
FROM dt
"""

ASSOCIATION_NOVELTY = f"""
WITH {SCORED},
{SOURCE_SCORES.format(src="scored_rows")},
firsts AS (SELECT targetId, diseaseId, min(year) AS f FROM ov GROUP BY ALL),
spine AS (SELECT f.targetId, f.diseaseId, s.year FROM firsts f, generate_series(f.f - 5, 2027) AS s(year)),
filled AS (
  SELECT sp.targetId, sp.diseaseId, sp.year,
         coalesce(arg_max(o.associationScore, o.year), 0) AS score,
         any_value(CASE WHEN o.year = sp.year THEN o.yearlyEvidenceCount END) AS cnt
  FROM spine sp LEFT JOIN ov o ON o.targetId = sp.targetId AND o.diseaseId = sp.diseaseId AND o.year <= sp.year
  GROUP BY ALL),
delta AS (
  SELECT *, score - coalesce(lag(score) OVER (PARTITION BY targetId, diseaseId ORDER BY year), score) AS d FROM filled),
nov AS (
  SELECT a.targetId, a.diseaseId, a.year, a.score, a.cnt,
         max(b.d / (1 + exp(2 * ((a.year - b.year) - 3)))) AS novelty
  FROM delta a JOIN delta b ON b.targetId = a.targetId AND b.diseaseId = a.diseaseId
    AND b.year BETWEEN a.year - 10 AND a.year
  GROUP BY ALL)
SELECT targetId, diseaseId,
       max(CASE WHEN year = 2027 THEN score END) AS associationScore,
       sum(cnt) AS evidenceCount,
       max(CASE WHEN year = 2026 THEN novelty END) AS currentNovelty,
       list({{'year': CASE WHEN year = 2027 THEN NULL ELSE year END, 'associationScore': score,
              'novelty': CASE WHEN year = 2027 THEN NULL ELSE novelty END, 'yearlyEvidenceCount': cnt}} ORDER BY year) AS timeseries
FROM nov GROUP BY ALL
"""

PROPAGATED_EVIDENCE = f"""
WITH RECURSIVE {SCORED},
raw_edges AS (
  SELECT regexp_extract(sub, '[^/]*$') AS sub, pred, regexp_extract(obj, '[^/]*$') AS obj FROM disease_edges),
remapped AS (
  SELECT DISTINCT coalesce(a.rid, e.sub) AS sub, e.pred, coalesce(b.rid, e.obj) AS obj
  FROM raw_edges e LEFT JOIN rep a ON a.sid = e.sub LEFT JOIN rep b ON b.sid = e.obj
  WHERE coalesce(a.rid, e.sub) IS DISTINCT FROM coalesce(b.rid, e.obj)),
isa AS (
  SELECT DISTINCT sub AS child, obj AS parent FROM remapped
  WHERE pred = 'is_a' AND sub IN (SELECT sid FROM live) AND obj IN (SELECT sid FROM live)),
reach(id, ancestor) AS (
  SELECT child, parent FROM isa
  UNION
  SELECT r.id, i.parent FROM reach r JOIN isa i ON i.child = r.ancestor),
closure AS (SELECT DISTINCT id, ancestor FROM reach WHERE id <> ancestor),
expansion AS (SELECT sid AS id, sid AS term FROM live UNION ALL SELECT id, ancestor FROM closure)
SELECT s.id, s.datasourceId, s.targetId, s.diseaseId AS sourceDiseaseId,
       CASE WHEN w.toPropagate = false THEN s.diseaseId ELSE e.term END AS diseaseId, s.score, s.year
FROM scored_rows s LEFT JOIN datasource_weights w USING (datasourceId)
LEFT JOIN expansion e ON e.id = s.diseaseId AND coalesce(w.toPropagate, true)
WHERE w.toPropagate = false OR e.term IS NOT NULL
"""

REFERENCE_SQL.update(
    {
        "validate_literature_evidence": VALIDATE_LITERATURE_EVIDENCE,
        "validate_gwas_evidence": VALIDATE_GWAS_EVIDENCE,
        "validate_variant_evidence": VALIDATE_VARIANT_EVIDENCE,
        "validate_gene_burden_evidence": VALIDATE_GENE_BURDEN_EVIDENCE,
        "validate_curated_evidence": VALIDATE_CURATED_EVIDENCE,
        "validate_animal_model_evidence": VALIDATE_ANIMAL_MODEL_EVIDENCE,
        "validate_rare_disease_evidence": VALIDATE_RARE_DISEASE_EVIDENCE,
        "validate_somatic_evidence": VALIDATE_SOMATIC_EVIDENCE,
        "validate_screen_evidence": VALIDATE_SCREEN_EVIDENCE,
        "validate_protein_literature_evidence": VALIDATE_PROTEIN_LITERATURE_EVIDENCE,
        "scored_evidence": SCORED_EVIDENCE,
        "source_harmonic_sums": SOURCE_HARMONIC_SUMS,
        "uncapped_pair_harmonic_sums": UNCAPPED_PAIR_HARMONIC_SUMS,
        "top_evidence_scores": TOP_EVIDENCE_SCORES,
        "best_evidence_per_pair": BEST_EVIDENCE_PER_PAIR,
        "source_scores_by_year": SOURCE_SCORES_BY_YEAR,
        "overall_scores_by_year": OVERALL_SCORES_BY_YEAR,
        "datatype_scores_by_year": DATATYPE_SCORES_BY_YEAR,
        "association_novelty": ASSOCIATION_NOVELTY,
        "propagated_evidence": PROPAGATED_EVIDENCE,
    }
)

# ---------------------------------------------------------------- the association release

import re as _re

_SCORE_CTES = ["pos", "gy", "gdt", "cum", "ss", "src", "ov_latest", "ov_ranked", "ov_counts", "ov", "hn",
               "dt_latest", "dt_ranked", "dt_counts", "dt"]


def _prefixed(sql: str, prefix: str, names) -> str:
    """Rename the listed CTEs of a fragment so it can appear twice in one query."""
    for n in sorted(names, key=len, reverse=True):
        sql = _re.sub(rf"(?<![\w.]){n}(?=[\s,.)])", prefix + n, sql)
    return sql


def _collate(prefix: str, rows: str) -> str:
    """Collated associations of a yearly table (CTE ``rows``) as CTE ``{prefix}out``."""
    p = prefix
    return f"""{p}firsts AS (SELECT targetId, diseaseId, min(year) AS f FROM {rows} GROUP BY ALL),
{p}keys AS (SELECT DISTINCT targetId, diseaseId, aggregationType, aggregationValue FROM {rows}),
{p}spine AS (
  SELECT k.targetId, k.diseaseId, k.aggregationType, k.aggregationValue, s.year
  FROM {p}keys k JOIN {p}firsts f USING (targetId, diseaseId), generate_series(f.f - 5, 2027) AS s(year)),
{p}filled AS (
  SELECT sp.targetId, sp.diseaseId, sp.aggregationType, sp.aggregationValue, sp.year,
         coalesce(arg_max(o.associationScore, o.year), 0) AS score,
         any_value(CASE WHEN o.year = sp.year THEN o.yearlyEvidenceCount END) AS cnt
  FROM {p}spine sp LEFT JOIN {rows} o ON o.targetId = sp.targetId AND o.diseaseId = sp.diseaseId
    AND o.aggregationType = sp.aggregationType AND o.aggregationValue IS NOT DISTINCT FROM sp.aggregationValue
    AND o.year <= sp.year
  GROUP BY ALL),
{p}delta AS (
  SELECT *, score - coalesce(lag(score) OVER (PARTITION BY targetId, diseaseId, aggregationType, aggregationValue
                                              ORDER BY year), score) AS d
  FROM {p}filled),
{p}nov AS (
  SELECT a.targetId, a.diseaseId, a.aggregationType, a.aggregationValue, a.year, a.score, a.cnt,
         max(b.d / (1 + exp(2 * ((a.year - b.year) - 3)))) AS novelty
  FROM {p}delta a JOIN {p}delta b ON b.targetId = a.targetId AND b.diseaseId = a.diseaseId
    AND b.aggregationType = a.aggregationType AND b.aggregationValue IS NOT DISTINCT FROM a.aggregationValue
    AND b.year BETWEEN a.year - 10 AND a.year
  GROUP BY ALL),
{p}out AS (
  SELECT diseaseId, targetId, aggregationType, aggregationValue,
         max(CASE WHEN year = 2027 THEN score END) AS associationScore,
         sum(cnt) AS evidenceCount,
         max(CASE WHEN year = 2026 THEN novelty END) AS currentNovelty,
         list({{'year': CASE WHEN year = 2027 THEN NULL ELSE year END, 'associationScore': score,
                'novelty': CASE WHEN year = 2027 THEN NULL ELSE novelty END, 'yearlyEvidenceCount': cnt}}
              ORDER BY year) AS timeseries
  FROM {p}nov GROUP BY ALL)"""


def _tables(prefix: str, evidence: str, aggregations) -> str:
    """Source scores and roll-ups of one evidence CTE, then collated tables ``{prefix}<agg>out``."""
    scores = _prefixed(SOURCE_SCORES.format(src=evidence), prefix, _SCORE_CTES)
    parts = [scores]
    yearly = {
        "datasourceId": f"SELECT targetId, diseaseId, 'datasourceId' AS aggregationType, datasourceId AS aggregationValue, year, associationScore, yearlyEvidenceCount FROM {prefix}ss",
        "datatypeId": f"SELECT targetId, diseaseId, 'datatypeId' AS aggregationType, datatypeId AS aggregationValue, year, associationScore, yearlyEvidenceCount FROM {prefix}dt",
        "overall": f"SELECT targetId, diseaseId, 'overall' AS aggregationType, 'None' AS aggregationValue, year, associationScore, yearlyEvidenceCount FROM {prefix}ov",
    }
    for agg in aggregations:
        p = f"{prefix}{agg.lower()}_"
        parts.append(f"{p}rows AS ({yearly[agg]})")
        parts.append(_collate(p, f"{p}rows"))
    return ",\n".join(parts)


PROPAGATED_ROWS = """raw_edges AS (
  SELECT regexp_extract(sub, '[^/]*$') AS sub, pred, regexp_extract(obj, '[^/]*$') AS obj FROM disease_edges),
remapped AS (
  SELECT DISTINCT coalesce(a.rid, e.sub) AS sub, e.pred, coalesce(b.rid, e.obj) AS obj
  FROM raw_edges e LEFT JOIN rep a ON a.sid = e.sub LEFT JOIN rep b ON b.sid = e.obj
  WHERE coalesce(a.rid, e.sub) IS DISTINCT FROM coalesce(b.rid, e.obj)),
isa AS (
  SELECT DISTINCT sub AS child, obj AS parent FROM remapped
  WHERE pred = 'is_a' AND sub IN (SELECT sid FROM live) AND obj IN (SELECT sid FROM live)),
reach(id, ancestor) AS (
  SELECT child, parent FROM isa
  UNION
  SELECT r.id, i.parent FROM reach r JOIN isa i ON i.child = r.ancestor),
closure AS (SELECT DISTINCT id, ancestor FROM reach WHERE id <> ancestor),
expansion AS (SELECT sid AS id, sid AS term FROM live UNION ALL SELECT id, ancestor FROM closure),
prop_rows AS (
  SELECT s.datasourceId, s.datatypeId, s.targetId,
         CASE WHEN w.toPropagate = false THEN s.diseaseId ELSE e.term END AS diseaseId, s.score, s.year
  FROM scored_rows s LEFT JOIN datasource_weights w USING (datasourceId)
  LEFT JOIN expansion e ON e.id = s.diseaseId AND coalesce(w.toPropagate, true)
  WHERE w.toPropagate = false OR e.term IS NOT NULL)"""

_ALL = ("datasourceId", "datatypeId", "overall")

ASSOCIATION_SCORES = f"""
WITH RECURSIVE {SCORED},
{PROPAGATED_ROWS},
{_tables("d_", "scored_rows", _ALL)},
{_tables("i_", "prop_rows", _ALL)}
""" + "\nUNION ALL\n".join(
    f"SELECT {flag} AS isDirect, diseaseId, targetId, aggregationType, aggregationValue, associationScore, "
    f"evidenceCount, currentNovelty, timeseries FROM {p}{agg.lower()}_out"
    for flag, p in (("true", "d_"), ("false", "i_"))
    for agg in _ALL
)

EVIDENCE_SEARCH_VIEW = f"""
WITH RECURSIVE {SCORED},
{PROPAGATED_ROWS},
{_tables("d_", "scored_rows", ("overall",))},
{_tables("i_", "prop_rows", ("overall",))},
names AS (SELECT DISTINCT ON (sid) regexp_extract(id, '[^/]*$') AS sid, lbl FROM disease_terms ORDER BY sid)
SELECT s.id AS rowId, s.diseaseId, s.targetId, s.datasourceId, s.datatypeId, s.score AS rowScore,
       CASE WHEN n.lbl IS NOT NULL THEN s.diseaseId || ' ' || n.lbl END AS diseaseData,
       CASE WHEN g.approvedName IS NOT NULL AND g.approvedSymbol IS NOT NULL
            THEN g.id || ' ' || g.approvedName || ' ' || g.approvedSymbol END AS targetData,
       dn.currentNovelty AS noveltyDirect, inn.currentNovelty AS noveltyIndirect
FROM scored_rows s
LEFT JOIN names n ON n.sid = s.diseaseId
LEFT JOIN gene_targets g ON g.id = s.targetId
LEFT JOIN d_overall_out dn ON dn.diseaseId = s.diseaseId AND dn.targetId = s.targetId
LEFT JOIN i_overall_out inn ON inn.diseaseId = s.diseaseId AND inn.targetId = s.targetId
"""

REFERENCE_SQL.update({"association_scores": ASSOCIATION_SCORES})

ASSOCIATION_TIMESERIES_VIEW = f"""
SELECT a.diseaseId, a.targetId, a.aggregationType, a.aggregationValue, u.e.year, u.e.associationScore, u.e.novelty,
       u.e.yearlyEvidenceCount, a.isDirect,
       a.targetId || '_' || a.diseaseId || '_' || CASE WHEN a.isDirect THEN 'true' ELSE 'false' END AS partitionKey
FROM ({ASSOCIATION_SCORES}) a, unnest(a.timeseries) AS u(e)
WHERE a.aggregationType IN ('overall', 'datasourceId')
"""
