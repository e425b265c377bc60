"""Purl, URL and empty-text helpers; plain concatenation, no escaping or case folding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def github_purl(owner: Column, repo: Column) -> Column:
    """``pkg:github/{owner}/{repo}``: the purl of a repository node."""
    return F.concat(F.lit("pkg:github/"), owner, F.lit("/"), repo)


def package_purl(ecosystem: Column, name: Column) -> Column:
    """``pkg:{ecosystem}/{name}``: the purl of a package node (no version)."""
    return F.concat(F.lit("pkg:"), ecosystem, F.lit("/"), name)


def github_url(owner: Column, repo: Column) -> Column:
    """``https://github.com/{owner}/{repo}``."""
    return F.concat(F.lit("https://github.com/"), owner, F.lit("/"), repo)


def non_empty(value: Column) -> Column:
    """True when ``value`` is neither NULL nor empty text."""
    return value.isNotNull() & (value != F.lit(""))


def empty_to_null(value: Column) -> Column:
    """Empty text becomes NULL; anything else is unchanged."""
    return F.when(value != F.lit(""), value)
