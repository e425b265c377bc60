"""Package registries: manifest classification and the advisory ecosystem alias rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Manifest path rules, tested in order on the lower-cased path; the first match wins.
MANIFEST_ECOSYSTEM_RULES: list[tuple[tuple[str, ...], str]] = [
    (("requirements.txt", "pyproject", "setup.py", "pipfile"), "pypi"),
    (("package.json", "yarn.lock"), "npm"),
    (("pom.xml",), "maven"),
    (("gemfile",), "rubygems"),
    (("composer.json",), "packagist"),
    (("go.mod",), "golang"),
    ((".github/workflows",), "githubactions"),
]

# (declared ecosystem, advisory ecosystem) pairs accepted besides equality.
ECOSYSTEM_ALIASES: list[tuple[str, str]] = [
    ("pypi", "pip"),
    ("packagist", "composer"),
    ("githubactions", "actions"),
]


def ecosystem_from_manifest(
    manifest: Column, rules: Sequence[tuple[Sequence[str], str]] = MANIFEST_ECOSYSTEM_RULES
) -> Column:
    """Registry of a manifest path: substring rules on the lower-cased path, else 'unknown'."""
    path = F.lower(manifest)
    expr = F.when(manifest.isNull() | (manifest == F.lit("")), F.lit("unknown"))
    for needles, ecosystem in rules:
        hit = None
        for needle in needles:
            test = path.contains(needle)
            hit = test if hit is None else (hit | test)
        expr = expr.when(hit, F.lit(ecosystem))
    return expr.otherwise(F.lit("unknown"))


def ecosystem_pair_accepted(
    declared: Column, advisory: Column, aliases: Sequence[tuple[str, str]] = ECOSYSTEM_ALIASES
) -> Column:
    """True when a declared ecosystem and an advisory ecosystem name the same registry."""
    accepted = declared == advisory
    for left, right in aliases:
        accepted = accepted | ((declared == F.lit(left)) & (advisory == F.lit(right)))
    return accepted


def matchable_ecosystems(
    advisory: Column, aliases: Sequence[tuple[str, str]] = ECOSYSTEM_ALIASES
) -> Column:
    """Declared ecosystems an advisory ecosystem matches, as an array.

    Exploding this turns the alias rule into a plain equi-join key, so the
    package match partitions on (name, ecosystem) instead of name alone.
    """
    candidates = [advisory] + [
        F.when(advisory == F.lit(right), F.lit(left)) for left, right in aliases
    ]
    return F.array_distinct(F.array_compact(F.array(*candidates)))
