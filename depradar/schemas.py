"""Declared schemas at every boundary: raw documents, bronze rows and silver tables."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# One declared dependency inside a manifest of a dependency-graph response.
DEPENDENCY = T.StructType([
    T.StructField("packageName", S),
    T.StructField("requirements", S),
    T.StructField("hasDependencies", T.BooleanType()),
    T.StructField("repository", T.StructType([
        T.StructField("name", S),
        T.StructField("owner", T.StructType([T.StructField("login", S)])),
    ])),
])

MANIFEST = T.StructType([
    T.StructField("filename", S),
    T.StructField("dependencies", T.StructType([
        T.StructField("nodes", T.ArrayType(DEPENDENCY)),
    ])),
])

# Body of a dependency-graph API response; unknown fields are ignored when parsing.
RESPONSE_BODY = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("repository", T.StructType([
            T.StructField("dependencyGraphManifests", T.StructType([
                T.StructField("nodes", T.ArrayType(MANIFEST)),
            ])),
        ])),
    ])),
    T.StructField("errors", T.ArrayType(T.StructType([T.StructField("message", S)]))),
])

# Bronze rows as the loader lands them (timestamps still text).
BRONZE_COMPONENTS = T.StructType([
    T.StructField("id", S),
    T.StructField("purl", S),
    T.StructField("name", S),
    T.StructField("ecosystem", S),
    T.StructField("github_url", S),
    T.StructField("last_update", S),
    T.StructField("_dlt_load_id", S),
    T.StructField("_dlt_id", S),
])

BRONZE_RELATIONS = T.StructType([
    T.StructField("parent_id", S),
    T.StructField("child_id", S),
    T.StructField("version", S),
    T.StructField("depth", T.IntegerType()),
    T.StructField("detected_at", S),
    T.StructField("_dlt_load_id", S),
    T.StructField("_dlt_id", S),
])

# Typed silver tables.
SILVER_COMPONENTS = T.StructType([
    T.StructField("id", S),
    T.StructField("purl", S),
    T.StructField("name", S),
    T.StructField("ecosystem", S),
    T.StructField("github_url", S),
    T.StructField("last_update", T.TimestampType()),
])

SILVER_RELATIONS = T.StructType([
    T.StructField("parent_id", S),
    T.StructField("child_id", S),
    T.StructField("version", S),
    T.StructField("depth", T.IntegerType()),
    T.StructField("detected_at", T.TimestampType()),
])

# Records of the advisory API as landed, one per record per page.
ADVISORY_FEED = T.StructType([
    T.StructField("ghsa_id", S),
    T.StructField("cve_id", S),
    T.StructField("severity", S),
    T.StructField("summary", S),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("cvss", T.StructType([
        T.StructField("score", T.DoubleType()),
        T.StructField("vector_string", S),
    ])),
    T.StructField("cwes", T.ArrayType(T.StructType([
        T.StructField("cwe_id", S),
        T.StructField("name", S),
    ]))),
    T.StructField("vulnerabilities", T.ArrayType(T.StructType([
        T.StructField("package", T.StructType([
            T.StructField("ecosystem", S),
            T.StructField("name", S),
        ])),
        T.StructField("vulnerable_version_range", S),
        T.StructField("first_patched_version", S),
    ]))),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
])

# One record of an advisory API page (a page is a JSON array of these).
ADVISORY_RECORD = T.StructType([f for f in ADVISORY_FEED.fields if f.name not in ("page", "fetched_at")])

# Loaded advisory store: root table and two child tables.
ADVISORIES = T.StructType([
    T.StructField("_dlt_id", S),
    T.StructField("_dlt_load_id", S),
    T.StructField("ghsa_id", S),
    T.StructField("cve_id", S),
    T.StructField("severity", S),
    T.StructField("summary", S),
    T.StructField("cvss__score", T.DoubleType()),
    T.StructField("updated_at", T.TimestampType()),
])

ADVISORY_CWES = T.StructType([
    T.StructField("_dlt_parent_id", S),
    T.StructField("_dlt_list_idx", T.IntegerType()),
    T.StructField("_dlt_id", S),
    T.StructField("cwe_id", S),
])

ADVISORY_PACKAGES = T.StructType([
    T.StructField("_dlt_parent_id", S),
    T.StructField("_dlt_list_idx", T.IntegerType()),
    T.StructField("_dlt_id", S),
    T.StructField("package__name", S),
    T.StructField("package__ecosystem", S),
    T.StructField("vulnerable_version_range", S),
    T.StructField("first_patched_version", S),
])
