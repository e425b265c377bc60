"""Column expressions shared by the jobs: ids, keys, time, severity, ecosystems."""

from depradar.functions.ecosystems import (
    ECOSYSTEM_ALIASES,
    MANIFEST_ECOSYSTEM_RULES,
    ecosystem_from_manifest,
    ecosystem_pair_accepted,
    matchable_ecosystems,
)
from depradar.functions.ids import (
    is_canonical_uuid,
    md5_u64,
    require_canonical_uuid,
    uuid5_url,
)
from depradar.functions.severity import (
    SEVERITY_LABELS,
    label_for_rank,
    severity_label,
    severity_rank,
)
from depradar.functions.text import (
    empty_to_null,
    github_purl,
    github_url,
    non_empty,
    package_purl,
)
from depradar.functions.times import (
    date_key,
    parse_iso_instant,
    truncate_to_millis,
    utc_date,
)

__all__ = [
    "ECOSYSTEM_ALIASES",
    "MANIFEST_ECOSYSTEM_RULES",
    "SEVERITY_LABELS",
    "date_key",
    "ecosystem_from_manifest",
    "ecosystem_pair_accepted",
    "empty_to_null",
    "github_purl",
    "github_url",
    "is_canonical_uuid",
    "label_for_rank",
    "matchable_ecosystems",
    "md5_u64",
    "non_empty",
    "package_purl",
    "parse_iso_instant",
    "require_canonical_uuid",
    "severity_label",
    "severity_rank",
    "truncate_to_millis",
    "utc_date",
    "uuid5_url",
]
