"""DuckDB SQL stating what some jobs return, over the input tables registered as views.

Used by the test suite to check the Spark jobs. Each statement is written in
the plain form (join, then group) so it also checks the rewrites the Spark
plans make (deduplicating before joins, exploding the ecosystem alias rule,
in-row counting). Session time zone is UTC.
"""

# Strict ISO-8601 instant: fraction of up to 6 digits, 'Z' or an offset.
_ISO = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})'"


def _ts(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_ISO}) THEN try_cast({col} AS TIMESTAMPTZ) END"


_LABEL = (
    "CASE WHEN lower({c}) = 'medium' THEN 'moderate' "
    "WHEN lower({c}) IN ('low', 'moderate', 'high', 'critical') THEN lower({c}) ELSE 'low' END"
)


def _label(col: str) -> str:
    return _LABEL.format(c=col)


_RANK = "CASE {c} WHEN 'low' THEN 1 WHEN 'moderate' THEN 2 WHEN 'high' THEN 3 WHEN 'critical' THEN 4 END"
_UNRANK = "(['low', 'moderate', 'high', 'critical'])[{c}]"

_ECO_MATCH = (
    "({d} = {v} OR ({d} = 'pypi' AND {v} = 'pip') OR ({d} = 'packagist' AND {v} = 'composer') "
    "OR ({d} = 'githubactions' AND {v} = 'actions'))"
)

TYPED_RELATIONS_SQL = f"""
SELECT parent_id, child_id, version, depth, {_ts('detected_at')} AS detected_at
FROM relation_sightings
"""

TYPED_COMPONENTS_SQL = f"""
SELECT id, purl, name, ecosystem, github_url, {_ts('last_update')} AS last_update
FROM component_sightings
"""

DIM_DEPENDENCY_SQL = """
SELECT md5_number_upper(c.id || coalesce(r.version, ''))::DECIMAL(20,0) AS unique_id,
       c.id AS dependency_id, c.name, r.version, c.ecosystem
FROM relation_sightings r JOIN component_sightings c ON c.id = r.child_id
GROUP BY c.id, c.name, r.version, c.ecosystem
"""

DIM_REPOSITORY_SQL = """
SELECT DISTINCT c.id AS repo_id, c.name AS repo_name, c.github_url
FROM component_sightings c JOIN relation_sightings r ON c.id = r.parent_id
WHERE c.github_url IS NOT NULL
"""

DIM_ADVISORY_SQL = f"""
WITH lists AS (
  SELECT _dlt_parent_id, list_sort(list(cwe_id)) AS cwe_list FROM advisory_cwes GROUP BY _dlt_parent_id
)
SELECT a.ghsa_id AS advisory_id, a.cve_id, {_label('a.severity')} AS severity_label, a.summary, a.cvss__score,
       coalesce(l.cwe_list, []::VARCHAR[]) AS cwe_list, a._dlt_id AS internal_id
FROM advisories a LEFT JOIN lists l ON a._dlt_id = l._dlt_parent_id
"""

FACT_VULNERABILITY_SCAN_SQL = f"""
WITH r AS ({TYPED_RELATIONS_SQL}),
d AS ({DIM_DEPENDENCY_SQL}),
a AS ({DIM_ADVISORY_SQL})
SELECT md5_number_upper(r.parent_id || r.child_id || v._dlt_parent_id)::DECIMAL(20,0) AS scan_id,
       CAST(strftime(date_trunc('millisecond', r.detected_at) AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_id,
       r.parent_id AS repo_id, d.unique_id AS dependency_key, a.advisory_id, a.severity_label,
       a.cvss__score AS severity_score, 1 AS is_vulnerable,
       CASE WHEN v.first_patched_version IS NOT NULL THEN 1 ELSE 0 END AS has_patch,
       date_trunc('millisecond', r.detected_at) AS detected_at
FROM r
JOIN d ON r.child_id = d.dependency_id AND (r.version = d.version OR (r.version IS NULL AND d.version IS NULL))
JOIN advisory_packages v ON d.name = v.package__name AND {_ECO_MATCH.format(d='d.ecosystem', v='v.package__ecosystem')}
JOIN a ON v._dlt_parent_id = a.internal_id
"""

SEVERITY_LABELS_SQL = f"""
SELECT severity, {_label('severity')} AS severity_label,
       {_RANK.format(c=_label('severity'))} AS severity_rank, count(*) AS revisions
FROM advisories GROUP BY severity
"""

ADVISORY_LATEST_REVISIONS_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ghsa_id ORDER BY updated_at DESC, _dlt_id ASC) AS rn,
         count(DISTINCT updated_at) OVER (PARTITION BY ghsa_id) AS revisions,
         count(*) OVER (PARTITION BY ghsa_id) AS rows
  FROM advisories
)
SELECT ghsa_id, _dlt_id, updated_at, cve_id, {_label('severity')} AS severity_label, cvss__score, revisions, rows
FROM ranked WHERE rn = 1
"""

CWE_FREQUENCY_SQL = """
SELECT c.cwe_id, count(DISTINCT a.ghsa_id) AS advisories, count(DISTINCT a._dlt_id) AS revisions, count(*) AS mentions
FROM advisory_cwes c JOIN advisories a ON c._dlt_parent_id = a._dlt_id
GROUP BY c.cwe_id
"""

ADVISORY_CWE_LISTS_SQL = """
SELECT _dlt_parent_id, list_sort(list(cwe_id)) AS cwe_list, count(*) AS cwes
FROM advisory_cwes GROUP BY _dlt_parent_id
"""

ORPHAN_ADVISORY_CHILDREN_SQL = """
SELECT 'advisory_cwes' AS table_name, _dlt_id, _dlt_parent_id, cwe_id AS value
FROM advisory_cwes WHERE _dlt_parent_id NOT IN (SELECT _dlt_id FROM advisories)
UNION ALL
SELECT 'advisory_packages', _dlt_id, _dlt_parent_id, package__name
FROM advisory_packages WHERE _dlt_parent_id NOT IN (SELECT _dlt_id FROM advisories)
"""

EDGES_BY_DEPTH_SQL = """
SELECT depth, count(*) AS sightings,
       count(DISTINCT (parent_id, child_id, coalesce(version, chr(0) || 'null'))) AS edges,
       count(DISTINCT parent_id) AS parents, count(DISTINCT child_id) AS children
FROM relation_sightings GROUP BY depth
"""

EDGE_HISTORY_SQL = f"""
SELECT parent_id, child_id, version, count(*) AS sightings, count(DISTINCT _dlt_load_id) AS loads,
       min(depth) AS min_depth, min({_ts('detected_at')}) AS first_detected, max({_ts('detected_at')}) AS last_detected
FROM relation_sightings GROUP BY parent_id, child_id, version
"""

LOAD_AUDIT_SQL = f"""
WITH stamped AS (
  SELECT _dlt_load_id AS load_id, 'components' AS table_name, _dlt_id, {_ts('last_update')} AS seen_at FROM component_sightings
  UNION ALL
  SELECT _dlt_load_id, 'dependency_relations', _dlt_id, {_ts('detected_at')} FROM relation_sightings
)
SELECT load_id, table_name, count(*) AS rows, count(DISTINCT _dlt_id) AS distinct_rows, min(seen_at) AS first_at, max(seen_at) AS last_at
FROM stamped GROUP BY load_id, table_name
"""

MALFORMED_NODE_IDS_SQL = """
WITH v AS (
  SELECT 'components' AS table_name, 'id' AS column_name, id AS value FROM component_sightings
  UNION ALL SELECT 'dependency_relations', 'parent_id', parent_id FROM relation_sightings
  UNION ALL SELECT 'dependency_relations', 'child_id', child_id FROM relation_sightings
)
SELECT table_name, column_name, value, count(*) AS rows FROM v
WHERE NOT regexp_full_match(value, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
GROUP BY ALL
"""

_UUID5 = (
    "(WITH h AS (SELECT sha1(unhex('6ba7b8119dad11d180b400c04fd430c8') || encode({c})) AS x) "
    "SELECT substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-5' || substr(x, 14, 3) || '-' || "
    "translate(substr(x, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(x, 18, 3) || '-' || "
    "substr(x, 21, 12) FROM h)"
)

COMPONENT_ID_AUDIT_SQL = f"""
WITH p AS (SELECT purl, id, {_UUID5.format(c='purl')} AS expected_id FROM component_sightings)
SELECT purl, expected_id, count(*) AS sightings,
       sum(CASE WHEN id IS DISTINCT FROM expected_id THEN 1 ELSE 0 END) AS mismatched, count(DISTINCT id) AS ids
FROM p GROUP BY purl, expected_id
"""

COMPONENT_LATEST_STATE_SQL = f"""
WITH s AS (SELECT *, {_ts('last_update')} AS ts FROM component_sightings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, _dlt_load_id DESC, _dlt_id DESC) AS rn
  FROM s
),
urls AS (
  SELECT id, github_url FROM (
    SELECT id, github_url,
           row_number() OVER (PARTITION BY id ORDER BY ts DESC NULLS LAST, _dlt_load_id DESC, _dlt_id DESC) AS rn
    FROM s WHERE github_url IS NOT NULL) WHERE rn = 1
),
agg AS (SELECT id, count(*) AS sightings, count(DISTINCT _dlt_load_id) AS loads FROM s GROUP BY id)
SELECT r.id, r.purl, r.name, r.ecosystem, u.github_url, r.ts AS last_update, g.sightings, g.loads
FROM ranked r JOIN agg g USING (id) LEFT JOIN urls u USING (id) WHERE r.rn = 1
"""

PACKAGE_ADVISORY_MATCHES_SQL = f"""
WITH d AS (SELECT DISTINCT dependency_id, name, ecosystem FROM ({DIM_DEPENDENCY_SQL}))
SELECT d.dependency_id, d.name, d.ecosystem, v._dlt_id AS package_row_id, v._dlt_parent_id AS advisory_row_id,
       v.package__ecosystem, v.first_patched_version
FROM d JOIN advisory_packages v ON d.name = v.package__name AND {_ECO_MATCH.format(d='d.ecosystem', v='v.package__ecosystem')}
"""

ALIAS_RULE_MISSES_SQL = f"""
WITH d AS (SELECT DISTINCT dependency_id, name, ecosystem FROM ({DIM_DEPENDENCY_SQL})),
n AS (SELECT child_id, count(*) AS declarations FROM relation_sightings GROUP BY child_id)
SELECT d.dependency_id, d.name, d.ecosystem, v._dlt_id AS package_row_id, v._dlt_parent_id AS advisory_row_id,
       v.package__ecosystem, coalesce(n.declarations, 0) AS declarations
FROM d JOIN advisory_packages v ON d.name = v.package__name
     AND NOT {_ECO_MATCH.format(d='d.ecosystem', v='v.package__ecosystem')}
LEFT JOIN n ON n.child_id = d.dependency_id
"""

REPO_VULNERABILITY_SUMMARY_SQL = f"""
SELECT repo_id, count(DISTINCT advisory_id) AS advisories, count(DISTINCT dependency_key) AS packages,
       count(*) AS findings, sum(CASE WHEN has_patch = 0 THEN 1 ELSE 0 END) AS unpatched,
       {_UNRANK.format(c='max(' + _RANK.format(c='severity_label') + ')')} AS worst_severity,
       max(severity_score) AS max_score
FROM ({FACT_VULNERABILITY_SCAN_SQL}) GROUP BY repo_id
"""

ADVISORY_BLAST_RADIUS_SQL = f"""
SELECT advisory_id, count(DISTINCT repo_id) AS repositories, count(DISTINCT dependency_key) AS dependencies,
       count(*) AS findings, {_UNRANK.format(c='max(' + _RANK.format(c='severity_label') + ')')} AS worst_severity,
       max(has_patch) AS patched
FROM ({FACT_VULNERABILITY_SCAN_SQL}) GROUP BY advisory_id
"""

UNPATCHED_FINDINGS_SQL = f"""
SELECT repo_id, dependency_key, advisory_id, count(*) AS rows,
       {_UNRANK.format(c='max(' + _RANK.format(c='severity_label') + ')')} AS worst_severity,
       max(detected_at) AS last_detected
FROM ({FACT_VULNERABILITY_SCAN_SQL}) WHERE has_patch = 0 GROUP BY repo_id, dependency_key, advisory_id
"""

SCAN_ID_COLLISIONS_SQL = f"""
SELECT scan_id, min(repo_id) AS repo_id, count(*) AS rows, count(DISTINCT dependency_key) AS dependency_keys,
       count(DISTINCT detected_at) AS detected_times
FROM ({FACT_VULNERABILITY_SCAN_SQL}) GROUP BY scan_id HAVING count(*) > 1
"""

TOP_VULNERABLE_DEPENDENCIES_SQL = f"""
WITH g AS (
  SELECT dependency_key, count(DISTINCT repo_id) AS repositories, count(DISTINCT advisory_id) AS advisories,
         count(*) AS findings
  FROM ({FACT_VULNERABILITY_SCAN_SQL}) GROUP BY dependency_key
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY repositories DESC, findings DESC, dependency_key ASC) AS INTEGER) AS rank, *
  FROM g) WHERE rank <= 50
"""

MOST_DEPENDED_PACKAGES_SQL = f"""
WITH g AS (
  SELECT child_id, count(DISTINCT parent_id) AS dependents, count(*) AS declarations
  FROM relation_sightings GROUP BY child_id
),
top AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY dependents DESC, declarations DESC, child_id ASC) AS INTEGER) AS rank, *
    FROM g) WHERE rank <= 100
),
state AS ({COMPONENT_LATEST_STATE_SQL})
SELECT t.rank, t.child_id, s.purl, s.name, s.ecosystem, t.dependents, t.declarations
FROM top t LEFT JOIN state s ON s.id = t.child_id
"""

FEED_ADVISORIES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ghsa_id, updated_at ORDER BY fetched_at DESC, page DESC) AS rn
  FROM advisory_feed
)
SELECT ghsa_id, updated_at, cve_id, severity, summary, cvss.score AS cvss__score,
       CAST(coalesce(len(cwes), 0) AS INTEGER) AS cwe_count,
       CAST(coalesce(len(vulnerabilities), 0) AS INTEGER) AS package_count
FROM ranked WHERE rn = 1
"""

ADVISORY_SYNC_COLUMNS_SQL = """
WITH cur AS (SELECT coalesce(max(updated_at), TIMESTAMPTZ '2026-01-01 00:00:00+00') AS c FROM advisories),
ranked AS (
  SELECT f.*, row_number() OVER (PARTITION BY ghsa_id, updated_at ORDER BY fetched_at DESC, page DESC) AS rn
  FROM advisory_feed f, cur WHERE f.updated_at >= cur.c
)
SELECT r.ghsa_id, r.updated_at, r.cve_id, r.severity, r.summary, r.cvss.score AS cvss__score
FROM ranked r
WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM advisories a WHERE a.ghsa_id = r.ghsa_id AND a.updated_at = r.updated_at)
"""


ADVISORY_REVISION_CHANGES_SQL = f"""
WITH revs AS (
  SELECT ghsa_id, updated_at, arg_min(severity, _dlt_id) AS severity, arg_min(cvss__score, _dlt_id) AS score
  FROM advisories GROUP BY ghsa_id, updated_at
),
labelled AS (SELECT ghsa_id, updated_at, {_label('severity')} AS label, score FROM revs),
paired AS (
  SELECT ghsa_id,
         lag(updated_at) OVER w AS from_updated_at, updated_at AS to_updated_at,
         lag(label) OVER w AS from_label, label AS to_label,
         lag(score) OVER w AS from_score, score AS to_score
  FROM labelled WINDOW w AS (PARTITION BY ghsa_id ORDER BY updated_at)
)
SELECT * FROM paired
WHERE from_updated_at IS NOT NULL
  AND (from_label IS DISTINCT FROM to_label OR from_score IS DISTINCT FROM to_score)
"""

ECOSYSTEM_EXPOSURE_SQL = f"""
WITH d AS ({DIM_DEPENDENCY_SQL}),
m AS (SELECT DISTINCT dependency_id, ecosystem FROM ({PACKAGE_ADVISORY_MATCHES_SQL}))
SELECT e.ecosystem,
       (SELECT count(DISTINCT dependency_id) FROM d WHERE d.ecosystem = e.ecosystem) AS packages,
       (SELECT count(*) FROM m WHERE m.ecosystem = e.ecosystem) AS matched_packages,
       (SELECT count(DISTINCT r.parent_id) FROM relation_sightings r JOIN m ON r.child_id = m.dependency_id
        WHERE m.ecosystem = e.ecosystem) AS repositories
FROM (SELECT DISTINCT ecosystem FROM d) e
"""

FINDINGS_BY_DAY_SQL = f"""
WITH cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, dayname(d) AS day_name,
         CASE WHEN isodow(d) >= 6 THEN 1 ELSE 0 END AS is_weekend
  FROM (SELECT DATE '2024-01-01' + CAST(i AS INTEGER) AS d FROM range(1500) t(i))
)
SELECT f.date_id, f.severity_label, cal.day_name, cal.is_weekend, count(*) AS findings,
       count(DISTINCT f.repo_id) AS repositories, sum(CASE WHEN f.has_patch = 0 THEN 1 ELSE 0 END) AS unpatched
FROM ({FACT_VULNERABILITY_SCAN_SQL}) f JOIN cal ON f.date_id = cal.date_id
GROUP BY f.date_id, f.severity_label, cal.day_name, cal.is_weekend
"""

CASE_ONLY_ADVISORY_MISSES_SQL = f"""
WITH d AS (SELECT DISTINCT dependency_id, name, ecosystem FROM ({DIM_DEPENDENCY_SQL}))
SELECT d.dependency_id, d.name, d.ecosystem, v._dlt_id AS package_row_id, v.package__name,
       v._dlt_parent_id AS advisory_row_id
FROM d JOIN advisory_packages v ON lower(d.name) = lower(v.package__name) AND d.name <> v.package__name
     AND {_ECO_MATCH.format(d='d.ecosystem', v='v.package__ecosystem')}
"""

HEAVY_HITTER_PACKAGES_SQL = """
SELECT child_id, CAST(count(*) AS DOUBLE) AS estimated_rows FROM relation_sightings
GROUP BY child_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM relation_sightings)
"""

# Rejection reason of a landed response: status, then unparsable body, then a top-level errors key.
_VALID_OBJECT = "(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT')"
_REASON = (
    "CASE WHEN status <> 200 THEN 'status' "
    f"WHEN body IS NULL OR NOT coalesce({_VALID_OBJECT}, false) THEN 'unparsable' "
    "WHEN list_contains(json_keys(CASE WHEN json_valid(body) THEN body END), 'errors') THEN 'errors' END"
)

RESPONSE_VALIDATION_SQL = f"""
WITH d AS (SELECT DISTINCT ON (response_id) * FROM manifest_responses ORDER BY response_id)
SELECT response_id, owner, repo, fetched_at, ({_REASON}) IS NULL AS accepted, {_REASON} AS reason FROM d
"""

LATEST_RESPONSES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY owner, repo ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM manifest_responses
)
SELECT owner, repo, response_id, fetched_at, status, ({_REASON}) IS NULL AS accepted FROM r WHERE rn = 1
"""

FETCH_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT ON (response_id) *, ({_REASON}) IS NULL AS ok FROM manifest_responses ORDER BY response_id),
latest AS (
  SELECT owner, repo, status FROM (
    SELECT *, row_number() OVER (PARTITION BY owner, repo ORDER BY fetched_at DESC, response_id DESC) AS rn FROM d)
  WHERE rn = 1
)
SELECT d.owner, d.repo, count(*) AS fetches, sum(CASE WHEN ok THEN 1 ELSE 0 END) AS accepted_fetches,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at, any_value(latest.status) AS latest_status
FROM d JOIN latest USING (owner, repo) GROUP BY d.owner, d.repo
"""

CRAWL_FAILURES_SQL = f"""
WITH d AS (SELECT DISTINCT ON (response_id) *, {_REASON} AS reason FROM manifest_responses ORDER BY response_id)
SELECT status, reason, count(*) AS responses, count(DISTINCT (owner, repo)) AS repositories,
       max(fetched_at) AS last_fetched_at
FROM d WHERE reason IS NOT NULL GROUP BY status, reason
"""

SCAN_MANIFEST_RESPONSES_SQL = f"""
WITH d AS (
  SELECT DISTINCT ON (response_id) response_id, owner, repo, status,
         CASE WHEN coalesce({_VALID_OBJECT}, false) THEN body END AS doc
  FROM manifest_responses ORDER BY response_id
)
SELECT response_id, owner, repo, status, doc IS NOT NULL AS parsed,
       coalesce(json_type(doc, '$.data.repository') = 'OBJECT', false) AS has_data,
       CASE WHEN doc IS NOT NULL THEN CAST(coalesce(json_array_length(doc, '$.data.repository.dependencyGraphManifests.nodes'), 0) AS INTEGER) END AS manifests,
       CASE WHEN doc IS NOT NULL THEN CAST(coalesce((
         SELECT sum(coalesce(json_array_length(m, '$.dependencies.nodes'), 0))
         FROM unnest(json_extract(doc, '$.data.repository.dependencyGraphManifests.nodes[*]')) AS t(m)), 0) AS INTEGER) END AS dependencies,
       CASE WHEN doc IS NOT NULL THEN coalesce(json_extract_string(doc, '$.errors[*].message'), []::VARCHAR[]) END AS error_messages
FROM d
"""

_ACCEPTED_BODIES = f"""
SELECT DISTINCT ON (response_id) response_id, owner, repo, fetched_at, body
FROM manifest_responses WHERE ({_REASON}) IS NULL ORDER BY response_id
"""


def _declarations(bodies: str) -> str:
    """Declarations of the given accepted bodies: first 100 manifests by 100 dependencies, named only."""
    return f"""
WITH b AS ({bodies}),
m AS (
  SELECT response_id, owner, repo, fetched_at, body,
         unnest(range(CAST(least(coalesce(json_array_length(body, '$.data.repository.dependencyGraphManifests.nodes'), 0), 100) AS BIGINT))) AS mi
  FROM b
),
mm AS (SELECT *, json_extract(body, '$.data.repository.dependencyGraphManifests.nodes[' || mi || ']') AS man FROM m),
dd AS (
  SELECT *, unnest(range(CAST(least(coalesce(json_array_length(man, '$.dependencies.nodes'), 0), 100) AS BIGINT))) AS di FROM mm
),
x AS (SELECT *, json_extract(man, '$.dependencies.nodes[' || di || ']') AS dep FROM dd)
SELECT response_id, owner, repo, fetched_at, CAST(mi AS INTEGER) AS manifest_index, CAST(di AS INTEGER) AS dependency_index,
       json_extract_string(man, '$.filename') AS manifest,
       json_extract_string(dep, '$.packageName') AS packageName,
       json_extract_string(dep, '$.requirements') AS requirements,
       CAST(json_extract(dep, '$.hasDependencies') AS BOOLEAN) AS hasDependencies,
       json_extract_string(dep, '$.repository.owner.login') AS repo_owner,
       json_extract_string(dep, '$.repository.name') AS repo_name
FROM x WHERE json_extract_string(dep, '$.packageName') IS NOT NULL
"""


_LATEST_ACCEPTED_BODIES = f"""
SELECT response_id, owner, repo, fetched_at, body FROM (
  SELECT *, row_number() OVER (PARTITION BY owner, repo ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM manifest_responses)
WHERE rn = 1 AND ({_REASON}) IS NULL
"""

_ECOSYSTEM = """CASE WHEN {m} IS NULL OR {m} = '' THEN 'unknown'
  WHEN contains(lower({m}), 'requirements.txt') OR contains(lower({m}), 'pyproject') OR contains(lower({m}), 'setup.py') OR contains(lower({m}), 'pipfile') THEN 'pypi'
  WHEN contains(lower({m}), 'package.json') OR contains(lower({m}), 'yarn.lock') THEN 'npm'
  WHEN contains(lower({m}), 'pom.xml') THEN 'maven'
  WHEN contains(lower({m}), 'gemfile') THEN 'rubygems'
  WHEN contains(lower({m}), 'composer.json') THEN 'packagist'
  WHEN contains(lower({m}), 'go.mod') THEN 'golang'
  WHEN contains(lower({m}), '.github/workflows') THEN 'githubactions'
  ELSE 'unknown' END"""

FLATTEN_MANIFESTS_SQL = f"""
SELECT response_id, manifest_index, dependency_index, manifest, packageName, requirements, hasDependencies,
       repo_owner, repo_name
FROM ({_declarations(_ACCEPTED_BODIES)})
"""

MANIFEST_ECOSYSTEMS_SQL = f"""
SELECT manifest, {_ECOSYSTEM.format(m='manifest')} AS ecosystem, count(*) AS declarations
FROM ({_declarations(_ACCEPTED_BODIES)}) GROUP BY manifest
"""

EXPANDABLE_DEPENDENCIES_SQL = f"""
WITH refs AS (
  SELECT repo_owner AS owner, repo_name AS repo, count(*) AS "references"
  FROM ({_declarations(_ACCEPTED_BODIES)})
  WHERE coalesce(repo_owner, '') <> '' AND coalesce(repo_name, '') <> ''
  GROUP BY repo_owner, repo_name
)
SELECT owner, repo, "references",
       EXISTS (SELECT 1 FROM manifest_responses r WHERE r.owner = refs.owner AND r.repo = refs.repo) AS has_response
FROM refs
"""

REPO_DEPENDENCY_COUNTS_SQL = f"""
WITH repos AS ({_LATEST_ACCEPTED_BODIES}),
decl AS ({_declarations(_LATEST_ACCEPTED_BODIES)})
SELECT r.owner, r.repo, count(DISTINCT d.manifest_index) AS manifests, count(d.response_id) AS declarations,
       count(DISTINCT d.packageName) AS distinct_packages
FROM repos r LEFT JOIN decl d ON d.response_id = r.response_id
GROUP BY r.owner, r.repo
"""

FLAT_REPO_COMPONENTS_SQL = f"""
SELECT {_UUID5.format(c="'pkg:github/' || owner || '/' || repo")} AS id, 'pkg:github/' || owner || '/' || repo AS purl,
       repo AS name, 'github' AS ecosystem, 'https://github.com/' || owner || '/' || repo AS github_url,
       fetched_at AS last_update
FROM ({_LATEST_ACCEPTED_BODIES})
"""

_FLAT = f"""
SELECT *, {_ECOSYSTEM.format(m='manifest')} AS eco FROM ({_declarations(_LATEST_ACCEPTED_BODIES)})
"""

FLAT_PACKAGE_COMPONENTS_SQL = f"""
SELECT response_id, manifest_index, dependency_index,
       {_UUID5.format(c="'pkg:' || eco || '/' || packageName")} AS id, 'pkg:' || eco || '/' || packageName AS purl,
       packageName AS name, eco AS ecosystem,
       CASE WHEN coalesce(repo_owner, '') <> '' AND coalesce(repo_name, '') <> ''
            THEN 'https://github.com/' || repo_owner || '/' || repo_name END AS github_url,
       fetched_at AS last_update
FROM ({_FLAT})
"""

FLAT_RELATIONS_SQL = f"""
SELECT response_id, manifest_index, dependency_index,
       {_UUID5.format(c="'pkg:github/' || owner || '/' || repo")} AS parent_id,
       {_UUID5.format(c="'pkg:' || eco || '/' || packageName")} AS child_id,
       nullif(requirements, '') AS version, 1 AS depth, fetched_at AS detected_at
FROM ({_FLAT})
"""

_FEED_REVISIONS = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ghsa_id, updated_at ORDER BY fetched_at DESC, page DESC) AS rn
  FROM advisory_feed {where})
WHERE rn = 1
"""

FEED_ADVISORY_CWES_SQL = f"""
SELECT ghsa_id, updated_at, CAST(i - 1 AS INTEGER) AS _dlt_list_idx, cwes[i].cwe_id AS cwe_id
FROM ({_FEED_REVISIONS.format(where='')}) f, range(1, coalesce(len(f.cwes), 0) + 1) t(i)
"""

FEED_ADVISORY_PACKAGES_SQL = f"""
SELECT ghsa_id, updated_at, CAST(i - 1 AS INTEGER) AS _dlt_list_idx,
       vulnerabilities[i].package.name AS package__name, vulnerabilities[i].package.ecosystem AS package__ecosystem,
       vulnerabilities[i].vulnerable_version_range AS vulnerable_version_range,
       vulnerabilities[i].first_patched_version AS first_patched_version
FROM ({_FEED_REVISIONS.format(where='')}) f, range(1, coalesce(len(f.vulnerabilities), 0) + 1) t(i)
"""

_CURSOR = "(SELECT coalesce(max(updated_at), TIMESTAMPTZ '2026-01-01 00:00:00+00') FROM advisories)"

_NEW_REVISIONS = f"""
SELECT 'rev-' || substr(sha256(ghsa_id || '@' || CAST(epoch_us(updated_at) AS VARCHAR)), 1, 32) AS _dlt_id, f.*
FROM ({_FEED_REVISIONS.format(where='WHERE updated_at >= ' + _CURSOR)}) f
WHERE NOT EXISTS (SELECT 1 FROM advisories a WHERE a.ghsa_id = f.ghsa_id AND a.updated_at = f.updated_at)
"""

ADVISORY_SYNC_SQL = f"""
SELECT _dlt_id, ghsa_id, updated_at, cve_id, severity, summary, cvss.score AS cvss__score FROM ({_NEW_REVISIONS})
"""

ADVISORY_SYNC_CWES_SQL = f"""
SELECT _dlt_id AS _dlt_parent_id, ghsa_id, updated_at, CAST(i - 1 AS INTEGER) AS _dlt_list_idx, cwes[i].cwe_id AS cwe_id
FROM ({_NEW_REVISIONS}) f, range(1, coalesce(len(f.cwes), 0) + 1) t(i)
"""

ADVISORY_SYNC_PACKAGES_SQL = f"""
SELECT _dlt_id AS _dlt_parent_id, ghsa_id, updated_at, CAST(i - 1 AS INTEGER) AS _dlt_list_idx,
       vulnerabilities[i].package.name AS package__name, vulnerabilities[i].package.ecosystem AS package__ecosystem,
       vulnerabilities[i].vulnerable_version_range AS vulnerable_version_range,
       vulnerabilities[i].first_patched_version AS first_patched_version
FROM ({_NEW_REVISIONS}) f, range(1, coalesce(len(f.vulnerabilities), 0) + 1) t(i)
"""

ADVISORY_CURSOR_SQL = f"""
SELECT {_CURSOR} AS cursor_before,
       greatest({_CURSOR}, coalesce((SELECT max(updated_at) FROM ({_NEW_REVISIONS})), {_CURSOR})) AS cursor_after,
       (SELECT count(*) FROM ({_NEW_REVISIONS})) AS new_revisions
"""

# Crawl: a repository's minimum depth is its shortest distance from the seed, so a
# depth-bounded walk over links followed by min(depth) states the breadth-first crawl.
_CRAWL_BASE = f"""
latest AS (
  SELECT owner, repo, response_id, fetched_at, ({_REASON}) IS NULL AS accepted FROM (
    SELECT *, row_number() OVER (PARTITION BY owner, repo ORDER BY fetched_at DESC, response_id DESC) AS rn
    FROM manifest_responses) WHERE rn = 1
),
decl AS ({_declarations(_LATEST_ACCEPTED_BODIES)}),
links AS (
  SELECT DISTINCT owner, repo, repo_owner AS next_owner, repo_name AS next_repo FROM decl
  WHERE coalesce(repo_owner, '') <> '' AND coalesce(repo_name, '') <> ''
),
counts AS (SELECT owner, repo, count(*) AS n FROM decl GROUP BY owner, repo),
req AS (SELECT request_id, owner, repo, max_depth, greatest(coalesce(max_depth, 2), 1) AS lim FROM crawl_requests)
"""

_CRAWL_VISITS = f"""
WITH RECURSIVE {_CRAWL_BASE},
walk(request_id, owner, repo, depth, lim) AS (
  SELECT request_id, owner, repo, 1, lim FROM req
  UNION
  SELECT w.request_id, l.next_owner, l.next_repo, w.depth + 1, w.lim
  FROM walk w JOIN links l ON l.owner = w.owner AND l.repo = w.repo
  WHERE w.depth < w.lim
),
v AS (SELECT request_id, owner, repo, min(depth) AS depth FROM walk GROUP BY request_id, owner, repo)
SELECT v.request_id, v.owner, v.repo, CAST(v.depth AS INTEGER) AS depth,
       CASE WHEN latest.accepted IS NULL THEN 'missing' WHEN latest.accepted THEN 'ok' ELSE 'failed' END AS outcome,
       CASE WHEN latest.accepted THEN coalesce(counts.n, 0) ELSE 0 END AS declarations,
       latest.fetched_at
FROM v LEFT JOIN latest USING (owner, repo) LEFT JOIN counts USING (owner, repo)
"""

CRAWL_VISITS_SQL = f"""
SELECT request_id, owner, repo, depth, outcome, declarations FROM ({_CRAWL_VISITS})
"""

CRAWL_DEPTH_COUNTS_SQL = f"""
SELECT request_id, depth, count(*) AS repositories FROM ({_CRAWL_VISITS}) GROUP BY request_id, depth
"""

_CRAWL_DECL = f"""
WITH RECURSIVE {_CRAWL_BASE}
SELECT owner, repo, fetched_at, packageName, requirements, repo_owner, repo_name,
       {_ECOSYSTEM.format(m='manifest')} AS eco FROM decl
"""

DEPENDENCY_CRAWL_SQL = f"""
SELECT v.request_id, {_UUID5.format(c="'pkg:github/' || v.owner || '/' || v.repo")} AS parent_id,
       {_UUID5.format(c="'pkg:' || d.eco || '/' || d.packageName")} AS child_id,
       nullif(d.requirements, '') AS version, v.depth, d.fetched_at AS detected_at
FROM ({_CRAWL_VISITS}) v JOIN ({_CRAWL_DECL}) d ON d.owner = v.owner AND d.repo = v.repo
WHERE v.outcome = 'ok'
"""

CRAWL_COMPONENTS_SQL = f"""
SELECT v.request_id, {_UUID5.format(c="'pkg:github/' || v.owner || '/' || v.repo")} AS id,
       'pkg:github/' || v.owner || '/' || v.repo AS purl, v.repo AS name, 'github' AS ecosystem,
       'https://github.com/' || v.owner || '/' || v.repo AS github_url, v.fetched_at AS last_update
FROM ({_CRAWL_VISITS}) v WHERE v.outcome = 'ok'
UNION ALL
SELECT v.request_id, {_UUID5.format(c="'pkg:' || d.eco || '/' || d.packageName")},
       'pkg:' || d.eco || '/' || d.packageName, d.packageName, d.eco,
       CASE WHEN coalesce(d.repo_owner, '') <> '' AND coalesce(d.repo_name, '') <> ''
            THEN 'https://github.com/' || d.repo_owner || '/' || d.repo_name END,
       d.fetched_at
FROM ({_CRAWL_VISITS}) v JOIN ({_CRAWL_DECL}) d ON d.owner = v.owner AND d.repo = v.repo
WHERE v.outcome = 'ok'
"""

CRAWL_REQUEST_SUMMARY_SQL = f"""
WITH v AS ({_CRAWL_VISITS}),
e AS ({DEPENDENCY_CRAWL_SQL}),
es AS (SELECT request_id, count(*) AS edges, count(DISTINCT child_id) AS packages FROM e GROUP BY request_id),
vs AS (
  SELECT request_id, count(*) AS repositories, sum(CASE WHEN outcome = 'ok' THEN 1 ELSE 0 END) AS expanded_ok,
         max(CASE WHEN depth = 1 THEN outcome END) AS seed_outcome
  FROM v GROUP BY request_id
)
SELECT r.request_id, r.owner, r.repo, CAST(coalesce(r.max_depth, 2) AS INTEGER) AS effective_depth,
       vs.seed_outcome, vs.repositories, vs.expanded_ok, coalesce(es.edges, 0) AS edges,
       coalesce(es.packages, 0) AS packages
FROM crawl_requests r JOIN vs USING (request_id) LEFT JOIN es USING (request_id)
"""

CRAWL_FULL_CLOSURE_SQL = f"""
WITH RECURSIVE {_CRAWL_BASE},
walk(request_id, owner, repo, depth) USING KEY (request_id, owner, repo) AS (
  SELECT request_id, owner, repo, 1 FROM req
  UNION
  SELECT w.request_id, l.next_owner, l.next_repo, w.depth + 1
  FROM walk w JOIN links l ON l.owner = w.owner AND l.repo = w.repo
  WHERE NOT EXISTS (
    SELECT 1 FROM recurring.walk r
    WHERE r.request_id = w.request_id AND r.owner = l.next_owner AND r.repo = l.next_repo)
)
SELECT w.request_id, count(*) AS repositories, CAST(max(w.depth) AS INTEGER) AS max_depth_reached,
       sum(CASE WHEN latest.accepted THEN coalesce(counts.n, 0) ELSE 0 END) AS edges
FROM walk w LEFT JOIN latest USING (owner, repo) LEFT JOIN counts USING (owner, repo)
GROUP BY w.request_id
"""

ADVISORY_FEED_STREAM_SQL = f"""
SELECT ghsa_id, updated_at, cve_id, severity, summary, cvss__score FROM ({ADVISORY_SYNC_SQL})
"""

GOLD_BUILD_SQL = f"""
SELECT 'dim_date' AS table_name, CAST(1500 AS BIGINT) AS rows
UNION ALL SELECT 'dim_repository', count(*) FROM ({DIM_REPOSITORY_SQL})
UNION ALL SELECT 'dim_dependency', count(*) FROM ({DIM_DEPENDENCY_SQL})
UNION ALL SELECT 'dim_advisory', count(*) FROM advisories
UNION ALL SELECT 'fact_vulnerability_scan', count(*) FROM ({FACT_VULNERABILITY_SCAN_SQL})
"""

PACKAGE_DEPENDENTS_SQL = f"""
WITH top AS (
  SELECT child_id FROM relation_sightings GROUP BY child_id ORDER BY count(*) DESC, child_id LIMIT 1
),
pkg AS (
  SELECT c.name, c.ecosystem FROM component_sightings c JOIN top ON c.id = top.child_id
  ORDER BY c.name, c.ecosystem LIMIT 1
),
ids AS (SELECT DISTINCT c.id FROM component_sightings c JOIN pkg ON c.name = pkg.name AND c.ecosystem = pkg.ecosystem),
r AS (SELECT * FROM ({TYPED_RELATIONS_SQL}) WHERE child_id IN (SELECT id FROM ids)),
names AS (SELECT id, max(name) AS repo_name FROM component_sightings WHERE ecosystem = 'github' GROUP BY id)
SELECT r.parent_id, r.version, names.repo_name, count(*) AS sightings, max(r.detected_at) AS last_detected
FROM r LEFT JOIN names ON names.id = r.parent_id GROUP BY r.parent_id, r.version, names.repo_name
"""


def _fact_rows(packages: str, advisories: str, relations: str = TYPED_RELATIONS_SQL, components: str = "component_sightings") -> str:
    """Fact rows over the given tables, with the revision row id."""
    return f"""
WITH r AS ({relations}),
d AS (
  SELECT md5_number_upper(c.id || coalesce(r.version, ''))::DECIMAL(20,0) AS unique_id,
         c.id AS dependency_id, c.name, r.version, c.ecosystem
  FROM r JOIN {components} c ON c.id = r.child_id GROUP BY c.id, c.name, r.version, c.ecosystem
),
a AS (SELECT _dlt_id AS internal_id, ghsa_id AS advisory_id, {_label('severity')} AS severity_label, cvss__score
      FROM {advisories})
SELECT md5_number_upper(r.parent_id || r.child_id || v._dlt_parent_id)::DECIMAL(20,0) AS scan_id,
       CAST(strftime(date_trunc('millisecond', r.detected_at) AT TIME ZONE 'UTC', '%Y%m%d') AS INTEGER) AS date_id,
       r.parent_id AS repo_id, d.unique_id AS dependency_key, a.advisory_id, a.severity_label,
       a.cvss__score AS severity_score, 1 AS is_vulnerable,
       CASE WHEN v.first_patched_version IS NOT NULL THEN 1 ELSE 0 END AS has_patch,
       date_trunc('millisecond', r.detected_at) AS detected_at,
       v._dlt_parent_id AS revision_row_id
FROM r
JOIN d ON r.child_id = d.dependency_id AND (r.version = d.version OR (r.version IS NULL AND d.version IS NULL))
JOIN {packages} v ON d.name = v.package__name AND {_ECO_MATCH.format(d='d.ecosystem', v='v.package__ecosystem')}
JOIN a ON v._dlt_parent_id = a.internal_id
"""


_EXTENDED_ADVISORIES = f"""(
  SELECT _dlt_id, ghsa_id, severity, cvss__score FROM advisories
  UNION ALL
  SELECT _dlt_id, ghsa_id, severity, cvss.score FROM ({_NEW_REVISIONS})
)"""

_NEW_PACKAGES = f"""(
  SELECT _dlt_id AS _dlt_parent_id, vulnerabilities[i].package.name AS package__name,
         vulnerabilities[i].package.ecosystem AS package__ecosystem,
         vulnerabilities[i].first_patched_version AS first_patched_version
  FROM ({_NEW_REVISIONS}) f, range(1, coalesce(len(f.vulnerabilities), 0) + 1) t(i)
)"""

_EXTENDED_PACKAGES = f"""(
  SELECT _dlt_parent_id, package__name, package__ecosystem, first_patched_version FROM advisory_packages
  UNION ALL
  SELECT * FROM {_NEW_PACKAGES}
)"""

VULNERABILITY_REFRESH_SQL = f"""
SELECT scan_id, date_id, repo_id, dependency_key, advisory_id, severity_label, severity_score, is_vulnerable,
       has_patch, detected_at
FROM ({_fact_rows(_EXTENDED_PACKAGES, _EXTENDED_ADVISORIES)})
"""

NEW_FINDINGS_AFTER_REFRESH_SQL = f"""
WITH f AS ({_fact_rows(_NEW_PACKAGES, _EXTENDED_ADVISORIES)}),
n AS (SELECT _dlt_id, updated_at FROM ({_NEW_REVISIONS}))
SELECT f.repo_id, f.dependency_key, f.advisory_id, n.updated_at, any_value(f.severity_label) AS severity_label,
       any_value(f.severity_score) AS severity_score, max(f.has_patch) AS has_patch, count(*) AS findings
FROM f JOIN n ON n._dlt_id = f.revision_row_id
GROUP BY f.repo_id, f.dependency_key, f.advisory_id, n.updated_at
"""

_NAMED_SOURCE = "coalesce(repo_owner, '') <> '' AND coalesce(repo_name, '') <> ''"
_DECLARED_ECOSYSTEM = _ECOSYSTEM.format(m="manifest")

CRAWL_FRONTIER_GROWTH_SQL = f"""
WITH refs AS (SELECT owner, repo, count(*) AS n FROM ({_CRAWL_DECL}) WHERE {_NAMED_SOURCE} GROUP BY owner, repo),
levels AS (
  SELECT request_id, depth, count(*) AS frontier, sum(CASE WHEN outcome = 'ok' THEN coalesce(n, 0) ELSE 0 END) AS candidates
  FROM ({_CRAWL_VISITS}) LEFT JOIN refs USING (owner, repo) GROUP BY request_id, depth
)
SELECT l.request_id, l.depth AS level, l.frontier,
       CASE WHEN l.depth < greatest(coalesce(r.max_depth, 2), 1) THEN l.candidates ELSE 0 END AS candidates,
       coalesce(n.frontier, 0) AS new_repositories
FROM levels l JOIN crawl_requests r USING (request_id)
LEFT JOIN levels n ON n.request_id = l.request_id AND n.depth = l.depth + 1
"""

_NAMED_ADVISORIES = f"""
SELECT v.package__name, v.package__ecosystem, v.first_patched_version, a.ghsa_id, a.cvss__score,
       {_RANK.format(c=_label('a.severity'))} AS rank
FROM advisory_packages v JOIN advisories a ON a._dlt_id = v._dlt_parent_id
"""

CRAWL_VULNERABILITY_REPORT_SQL = f"""
SELECT c.request_id, 'pkg:' || d.eco || '/' || d.packageName AS purl, n.ghsa_id AS advisory_id,
       min(c.depth) AS min_depth, count(DISTINCT (c.owner, c.repo)) AS repositories,
       {_UNRANK.format(c='max(n.rank)')} AS worst_severity,
       max(n.cvss__score) FILTER (NOT isnan(n.cvss__score)) AS max_score,
       max(CASE WHEN n.first_patched_version IS NULL THEN 0 ELSE 1 END) AS has_patch
FROM ({_CRAWL_VISITS}) c JOIN ({_CRAWL_DECL}) d ON d.owner = c.owner AND d.repo = c.repo
JOIN ({_NAMED_ADVISORIES}) n ON n.package__name = d.packageName AND {_ECO_MATCH.format(d='d.eco', v='n.package__ecosystem')}
WHERE c.outcome = 'ok'
GROUP BY ALL
"""

DEPENDENCY_CHANGES_SQL = f"""
WITH history AS (
  SELECT response_id, owner, repo, fetched_at, lag(response_id) OVER (PARTITION BY owner, repo ORDER BY fetched_at, response_id) AS earlier
  FROM ({_ACCEPTED_BODIES})
),
declared AS (
  SELECT response_id, {_DECLARED_ECOSYSTEM} AS ecosystem, packageName AS package_name,
         coalesce(list_sort(list(DISTINCT requirements) FILTER (requirements <> '')), []) AS versions
  FROM ({_declarations(_ACCEPTED_BODIES)}) GROUP BY ALL
),
was AS (SELECT h.response_id, d.* EXCLUDE (response_id) FROM history h JOIN declared d ON d.response_id = h.earlier),
now AS (SELECT d.* FROM history h JOIN declared d USING (response_id) WHERE h.earlier IS NOT NULL)
SELECT response_id, owner, repo, fetched_at, ecosystem, package_name,
       CASE WHEN was.versions IS NULL THEN 'added' WHEN now.versions IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(was.versions, []) AS versions_before, coalesce(now.versions, []) AS versions_after
FROM was FULL JOIN now USING (response_id, ecosystem, package_name) JOIN history USING (response_id)
WHERE was.versions IS DISTINCT FROM now.versions
"""

SBOM_EXPORT_SQL = f"""
WITH declared AS (
  SELECT owner, repo, packageName, {_DECLARED_ECOSYSTEM} AS eco, nullif(requirements, '') AS version
  FROM ({_declarations(_LATEST_ACCEPTED_BODIES)})
),
components AS (
  SELECT owner, repo, list({{'purl': purl, 'version': version}} ORDER BY purl, version NULLS FIRST) AS components
  FROM (SELECT DISTINCT owner, repo, 'pkg:' || eco || '/' || packageName AS purl, version FROM declared) GROUP BY owner, repo
),
known AS (
  SELECT owner, repo, list_sort(list(DISTINCT ghsa_id)) AS advisory_ids
  FROM declared d JOIN ({_NAMED_ADVISORIES}) n ON n.package__name = d.packageName AND {_ECO_MATCH.format(d='d.eco', v='n.package__ecosystem')}
  GROUP BY owner, repo
)
SELECT owner, repo, response_id, fetched_at, coalesce(components, []) AS components, coalesce(advisory_ids, []) AS advisory_ids
FROM ({_LATEST_ACCEPTED_BODIES}) LEFT JOIN components USING (owner, repo) LEFT JOIN known USING (owner, repo)
"""

TRANSITIVE_EXPOSURE_SQL = f"""
WITH RECURSIVE declared AS (
  SELECT owner, repo, packageName, {_DECLARED_ECOSYSTEM} AS eco, repo_owner, repo_name FROM ({_declarations(_LATEST_ACCEPTED_BODIES)})
),
hits AS (
  SELECT owner, repo, max(rank) AS rank
  FROM declared d JOIN ({_NAMED_ADVISORIES}) n ON n.package__name = d.packageName AND {_ECO_MATCH.format(d='d.eco', v='n.package__ecosystem')}
  GROUP BY owner, repo
),
links AS (SELECT DISTINCT owner, repo, repo_owner, repo_name FROM declared WHERE {_NAMED_SOURCE}),
walk(owner, repo, hit_owner, hit_repo, hops) USING KEY (owner, repo, hit_owner, hit_repo) AS (
  SELECT owner, repo, owner, repo, 0 FROM hits
  UNION
  SELECT l.owner, l.repo, w.hit_owner, w.hit_repo, w.hops + 1
  FROM walk w JOIN links l ON l.repo_owner = w.owner AND l.repo_name = w.repo
  WHERE NOT EXISTS (
    SELECT 1 FROM recurring.walk r
    WHERE r.owner = l.owner AND r.repo = l.repo AND r.hit_owner = w.hit_owner AND r.hit_repo = w.hit_repo)
)
SELECT w.owner, w.repo, min(w.hops) AS hops, {_UNRANK.format(c='max(h.rank)')} AS worst_severity
FROM walk w JOIN hits h ON h.owner = w.hit_owner AND h.repo = w.hit_repo GROUP BY w.owner, w.repo
"""

# At a distance of one, the Damerau-Levenshtein distance is one inserted, dropped, replaced or swapped character.
LOOKALIKE_PACKAGES_SQL = f"""
WITH named AS (
  SELECT c.id, c.name, c.ecosystem, count(DISTINCT r.parent_id) AS dependents
  FROM ({COMPONENT_LATEST_STATE_SQL}) c JOIN relation_sightings r ON r.child_id = c.id GROUP BY ALL
)
SELECT s.id AS suspect_id, t.id AS target_id, s.ecosystem, s.name AS suspect_name, t.name AS target_name,
       s.dependents AS suspect_dependents, t.dependents AS target_dependents
FROM named s JOIN named t ON t.ecosystem = s.ecosystem AND t.dependents >= 3 * s.dependents
WHERE abs(length(s.name) - length(t.name)) <= 1 AND damerau_levenshtein(lower(s.name), lower(t.name)) = 1
"""

MERGED_COMPONENT_LOADS_SQL = "SELECT * FROM component_loads_v1 UNION ALL BY NAME SELECT * FROM component_loads_v2"

STALE_GOLD_CHECK_SQL = """
WITH silver AS (SELECT _dlt_load_id AS load_id FROM component_sightings UNION SELECT _dlt_load_id FROM relation_sightings),
loads AS (
  SELECT 'dim_repository' AS table_name, load_id FROM silver
  UNION SELECT 'dim_dependency', load_id FROM silver
  UNION SELECT 'dim_advisory', _dlt_load_id FROM advisories
  UNION SELECT 'fact_vulnerability_scan', load_id FROM silver
  UNION SELECT 'fact_vulnerability_scan', _dlt_load_id FROM advisories
),
unseen AS (
  SELECT * FROM loads l WHERE NOT EXISTS (
    SELECT 1 FROM gold_builds b WHERE b.table_name = l.table_name AND b.status = 'success' AND list_contains(b.load_ids, l.load_id))
)
SELECT t.table_name,
       (SELECT max(finished_at) FROM gold_builds b WHERE b.table_name = t.table_name AND b.status = 'success') AS last_built_at,
       count(u.load_id) AS unseen_loads, max(u.load_id) AS newest_unseen_load, count(u.load_id) > 0 AS rebuild_due
FROM (SELECT DISTINCT table_name FROM loads) t LEFT JOIN unseen u USING (table_name) GROUP BY t.table_name
"""


# Crawled and new rows next to those already in silver.
_EXTENDED_RELATIONS = f"""
SELECT * FROM ({TYPED_RELATIONS_SQL})
UNION ALL SELECT parent_id, child_id, version, depth, detected_at FROM ({DEPENDENCY_CRAWL_SQL})
"""
_EXTENDED_COMPONENTS = f"""(
  SELECT id, name, ecosystem FROM component_sightings
  UNION ALL SELECT id, name, ecosystem FROM ({CRAWL_COMPONENTS_SQL})
)"""

LANDING_TO_GOLD_SQL = f"""
SELECT date_id, repo_id, dependency_key, advisory_id, severity_label, severity_score, is_vulnerable, has_patch, detected_at
FROM ({_fact_rows(_EXTENDED_PACKAGES, _EXTENDED_ADVISORIES, _EXTENDED_RELATIONS, _EXTENDED_COMPONENTS)})
"""

_N = "[0-9]{1,9}"


def _key(release: str) -> str:
    """A release as text that sorts like it: numbers of fixed width, without the zeros at its end."""
    padded = f"array_to_string(list_transform(string_split({release}, '.'), lambda n: lpad(n, 10, '0')), '.')"
    return rf"regexp_replace({padded}, '(\.0000000000)+$', '')"


def _intervals(texts: str) -> str:
    """Per text ``t``, from where to where its conditions allow releases; no row for another form.

    '!' sorts before '.', so a key with '!' lies just after its release.
    """
    release = rf"{_N}(\.{_N})*"
    first, second = (f"CAST(numbers[{i}] AS INTEGER)" for i in (1, 2))
    return rf"""
SELECT t, max(low) AS low, min(high) AS high FROM (
  SELECT t,
         CASE WHEN form IS NULL THEN NULL WHEN sign IN ('<', '<=') THEN '' WHEN sign = '>' THEN {_key('release')} || '!'
              ELSE {_key('release')} END AS low,
         CASE form WHEN 'major' THEN {_key(f"CAST({first} + 1 AS VARCHAR)")}
              WHEN 'minor' THEN {_key(f"{first} || '.' || ({second} + 1)")}
              WHEN 'plain' THEN CASE sign WHEN '<' THEN {_key('release')} WHEN '<=' THEN {_key('release')} || '!'
                                     WHEN '=' THEN {_key('release')} || '!' ELSE '~' END END AS high
  FROM (
    SELECT t, regexp_extract(c, '[<>=]+') AS sign, regexp_extract(c, '{release}') AS release,
           regexp_extract_all(c, '[0-9]+') AS numbers,
           CASE WHEN regexp_full_match(c, ' *(<|<=|>|>=|=) *{release} *') THEN 'plain'
                WHEN regexp_full_match(c, ' *= *{_N}(\.\*)?\.\* *') THEN 'major'
                WHEN regexp_full_match(c, ' *= *{_N}\.{_N}\.\* *') THEN 'minor'
                WHEN regexp_full_match(c, ' *~> *{_N}\.{_N}\.{_N} *') THEN 'minor'
                WHEN regexp_full_match(c, ' *\^ *{_N}\.{_N}\.{_N} *') AND NOT regexp_matches(c, '^ *\^ *0+\.') THEN 'major' END AS form
    FROM (SELECT t, unnest(string_split(t, ',')) AS c FROM (SELECT DISTINCT t FROM ({texts}) WHERE t IS NOT NULL))
  )
) GROUP BY t HAVING count(low) = count(*)
"""


_CURRENT_RANGES = f"""
SELECT v.package__name, v.package__ecosystem, v._dlt_id AS package_row_id, a.ghsa_id, i.low, i.high
FROM advisory_packages v JOIN ({ADVISORY_LATEST_REVISIONS_SQL}) a ON a._dlt_id = v._dlt_parent_id
LEFT JOIN ({_intervals("SELECT vulnerable_version_range AS t FROM advisory_packages WHERE NOT regexp_matches(vulnerable_version_range, '[*~^]')")}) i
ON i.t = v.vulnerable_version_range
"""
_VERDICT_RANK = """CASE WHEN i.low IS NULL OR v.low IS NULL OR i.low >= i.high THEN 3
  WHEN i.low >= v.low AND i.high <= v.high THEN 1
  WHEN greatest(i.low, v.low) < least(i.high, v.high) THEN 2 ELSE 4 END"""

VERSION_CHECKED_FINDINGS_SQL = f"""
SELECT e.parent_id AS repo_id, e.child_id AS dependency_id, e.version, v.ghsa_id AS advisory_id,
       (['affected', 'possible', 'unclear', 'safe'])[min({_VERDICT_RANK})] AS verdict
FROM (SELECT DISTINCT parent_id, child_id, version FROM relation_sightings) e
JOIN ({PACKAGE_ADVISORY_MATCHES_SQL}) m ON m.dependency_id = e.child_id
JOIN ({_CURRENT_RANGES}) v ON v.package_row_id = m.package_row_id
LEFT JOIN ({_intervals("SELECT version AS t FROM relation_sightings")}) i ON i.t = e.version
GROUP BY ALL
"""

REMEDIATION_HISTORY_SQL = f"""
WITH declared AS (SELECT *, {_DECLARED_ECOSYSTEM} AS eco FROM ({_declarations(_ACCEPTED_BODIES)})),
fetches AS (
  SELECT *, row_number() OVER (PARTITION BY owner, repo ORDER BY fetched_at, response_id) AS n FROM ({_ACCEPTED_BODIES})
),
found AS (
  SELECT DISTINCT f.owner, f.repo, 'pkg:' || d.eco || '/' || d.packageName AS purl, v.ghsa_id AS advisory_id, f.n
  FROM declared d JOIN fetches f USING (response_id)
  JOIN ({_CURRENT_RANGES}) v ON v.package__name = d.packageName AND {_ECO_MATCH.format(d='d.eco', v='v.package__ecosystem')}
  JOIN ({_intervals("SELECT requirements AS t FROM declared")}) i ON i.t = d.requirements
  WHERE {_VERDICT_RANK} = 1
),
spans AS (SELECT owner, repo, purl, advisory_id, min(n) AS opened, max(n) AS last_seen FROM found GROUP BY ALL)
SELECT s.owner, s.repo, s.purl, s.advisory_id, o.fetched_at AS opened_at, l.fetched_at AS last_seen_at, c.fetched_at AS closed_at
FROM spans s JOIN fetches o ON (o.owner, o.repo, o.n) = (s.owner, s.repo, s.opened)
JOIN fetches l ON (l.owner, l.repo, l.n) = (s.owner, s.repo, s.last_seen)
LEFT JOIN fetches c ON (c.owner, c.repo, c.n) = (s.owner, s.repo, s.last_seen + 1)
"""


ORACLE_SQL: dict[str, str] = {
    "landing_to_gold": LANDING_TO_GOLD_SQL,
    "version_checked_findings": VERSION_CHECKED_FINDINGS_SQL,
    "remediation_history": REMEDIATION_HISTORY_SQL,
    "typed_relations": TYPED_RELATIONS_SQL,
    "typed_components": TYPED_COMPONENTS_SQL,
    "dim_dependency": DIM_DEPENDENCY_SQL,
    "dim_repository": DIM_REPOSITORY_SQL,
    "dim_advisory": DIM_ADVISORY_SQL,
    "fact_vulnerability_scan": FACT_VULNERABILITY_SCAN_SQL,
    "severity_labels": SEVERITY_LABELS_SQL,
    "advisory_latest_revisions": ADVISORY_LATEST_REVISIONS_SQL,
    "cwe_frequency": CWE_FREQUENCY_SQL,
    "advisory_cwe_lists": ADVISORY_CWE_LISTS_SQL,
    "orphan_advisory_children": ORPHAN_ADVISORY_CHILDREN_SQL,
    "edges_by_depth": EDGES_BY_DEPTH_SQL,
    "edge_history": EDGE_HISTORY_SQL,
    "load_audit": LOAD_AUDIT_SQL,
    "malformed_node_ids": MALFORMED_NODE_IDS_SQL,
    "component_id_audit": COMPONENT_ID_AUDIT_SQL,
    "component_latest_state": COMPONENT_LATEST_STATE_SQL,
    "package_advisory_matches": PACKAGE_ADVISORY_MATCHES_SQL,
    "alias_rule_misses": ALIAS_RULE_MISSES_SQL,
    "repo_vulnerability_summary": REPO_VULNERABILITY_SUMMARY_SQL,
    "advisory_blast_radius": ADVISORY_BLAST_RADIUS_SQL,
    "unpatched_findings": UNPATCHED_FINDINGS_SQL,
    "scan_id_collisions": SCAN_ID_COLLISIONS_SQL,
    "top_vulnerable_dependencies": TOP_VULNERABLE_DEPENDENCIES_SQL,
    "most_depended_packages": MOST_DEPENDED_PACKAGES_SQL,
    "feed_advisories": FEED_ADVISORIES_SQL,
    "advisory_revision_changes": ADVISORY_REVISION_CHANGES_SQL,
    "ecosystem_exposure": ECOSYSTEM_EXPOSURE_SQL,
    "findings_by_day": FINDINGS_BY_DAY_SQL,
    "case_only_advisory_misses": CASE_ONLY_ADVISORY_MISSES_SQL,
    "heavy_hitter_packages": HEAVY_HITTER_PACKAGES_SQL,
    "response_validation": RESPONSE_VALIDATION_SQL,
    "latest_responses": LATEST_RESPONSES_SQL,
    "fetch_history": FETCH_HISTORY_SQL,
    "crawl_failures": CRAWL_FAILURES_SQL,
    "scan_manifest_responses": SCAN_MANIFEST_RESPONSES_SQL,
    "flatten_manifests": FLATTEN_MANIFESTS_SQL,
    "manifest_ecosystems": MANIFEST_ECOSYSTEMS_SQL,
    "expandable_dependencies": EXPANDABLE_DEPENDENCIES_SQL,
    "repo_dependency_counts": REPO_DEPENDENCY_COUNTS_SQL,
    "flat_repo_components": FLAT_REPO_COMPONENTS_SQL,
    "flat_package_components": FLAT_PACKAGE_COMPONENTS_SQL,
    "flat_relations": FLAT_RELATIONS_SQL,
    "feed_advisory_cwes": FEED_ADVISORY_CWES_SQL,
    "feed_advisory_packages": FEED_ADVISORY_PACKAGES_SQL,
    "advisory_sync": ADVISORY_SYNC_SQL,
    "advisory_sync_cwes": ADVISORY_SYNC_CWES_SQL,
    "advisory_sync_packages": ADVISORY_SYNC_PACKAGES_SQL,
    "advisory_cursor": ADVISORY_CURSOR_SQL,
    "crawl_visits": CRAWL_VISITS_SQL,
    "crawl_depth_counts": CRAWL_DEPTH_COUNTS_SQL,
    "dependency_crawl": DEPENDENCY_CRAWL_SQL,
    "crawl_components": CRAWL_COMPONENTS_SQL,
    "crawl_request_summary": CRAWL_REQUEST_SUMMARY_SQL,
    "crawl_full_closure": CRAWL_FULL_CLOSURE_SQL,
    "components_stream_ingest": TYPED_COMPONENTS_SQL,
    "relations_stream_ingest": TYPED_RELATIONS_SQL,
    "silver_sorted_relations": TYPED_RELATIONS_SQL,
    "advisory_feed_stream": ADVISORY_FEED_STREAM_SQL,
    "gold_build": GOLD_BUILD_SQL,
    "package_dependents": PACKAGE_DEPENDENTS_SQL,
    "vulnerability_refresh": VULNERABILITY_REFRESH_SQL,
    "new_findings_after_refresh": NEW_FINDINGS_AFTER_REFRESH_SQL,
    "crawl_frontier_growth": CRAWL_FRONTIER_GROWTH_SQL,
    "crawl_vulnerability_report": CRAWL_VULNERABILITY_REPORT_SQL,
    "dependency_changes": DEPENDENCY_CHANGES_SQL,
    "sbom_export": SBOM_EXPORT_SQL,
    "transitive_exposure": TRANSITIVE_EXPOSURE_SQL,
    "lookalike_packages": LOOKALIKE_PACKAGES_SQL,
    "merged_component_loads": MERGED_COMPONENT_LOADS_SQL,
    "stale_gold_check": STALE_GOLD_CHECK_SQL,
}
