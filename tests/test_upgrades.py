"""Upgrade proposals against a plain comparison of releases."""

import re
from collections import defaultdict

import pytest

from depradar import jobs
from tests.conftest import data_root


def _numbers(text):
    numbers = [int(n) for n in text.split(".")]
    while len(numbers) > 1 and not numbers[-1]:
        numbers.pop()
    return numbers


def _covers(text, release):
    """Whether a range of plain conditions holds a release; a text of another form holds all."""
    conditions = [re.fullmatch(r" *(<=|>=|<|>|=) *(\d{1,9}(?:\.\d{1,9})*) *", c) for c in (text or "").split(",")]
    if not all(conditions):
        return True
    order = {"<": -1, "<=": -1, ">": 1, ">=": 1, "=": 0}
    for sign, bound in (c.groups() for c in conditions):
        side = (_numbers(release) > _numbers(bound)) - (_numbers(release) < _numbers(bound))
        if side != order[sign] and not (side == 0 and "=" in sign):
            return False
    return True


def _lowest(version):
    """Lowest release that a requirement names as allowed, and whether it is allowed itself."""
    found = [(_numbers(n), s != ">") for s, n in re.findall(r"(>=|=|>|~>|\^) *(\d+(?:\.\d+)*)", version)]
    return max(found, key=lambda f: (f[0], not f[1]), default=([0], True))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upgrades_are_the_lowest_releases_that_no_advisory_covers(spark, scale):
    root = data_root(scale)
    current = {r._dlt_id for r in jobs.advisory_latest_revisions(spark, root).collect()}
    known = defaultdict(set)
    ranges_of = {r._dlt_id: r.vulnerable_version_range for r in spark.read.parquet(f"{root}/advisory_packages.parquet").collect()}
    for r in jobs.package_advisory_matches(spark, root).collect():
        if r.advisory_row_id in current:
            known[r.dependency_id].add((ranges_of[r.package_row_id], r.first_patched_version))
    counts = defaultdict(int)
    for r in jobs.version_checked_findings(spark, root).filter("verdict in ('affected', 'possible')").collect():
        counts[(r.repo_id, r.dependency_id, r.version)] += 1
    found = {(r.repo_id, r.dependency_id, r.version): (r.advisories, r.upgrade_to) for r in jobs.upgrade_plan(spark, root).collect()}
    assert {k: n for k, (n, _) in found.items()} == counts and any(u for _, u in found.values())
    for (_, package, version), (_, upgrade) in found.items():
        low, itself = _lowest(version)
        ranges = [r for r, _ in known[package]]
        safe = {p for _, p in known[package] if p and re.fullmatch(r"\d{1,9}(\.\d{1,9})*", p) and not any(_covers(r, p) for r in ranges)}
        safe = [p for p in safe if _numbers(p) > low or (itself and _numbers(p) == low)]
        assert upgrade == min(safe, key=lambda p: (_numbers(p), p), default=None)
