"""Version requirements against vulnerable ranges, checked release by release."""

import itertools
import operator
import re

import pytest
from pyspark.sql import functions as F

from depradar.functions.versions import leading_verdict, releases_within, version_verdict

# Every release up to three numbers from 0 to 4, and one just above each of them.
SHORT = [r for n in (1, 2, 3) for r in itertools.product(range(5), repeat=n)]
RELEASES = {r + (0,) * (3 - len(r)) + tail for r in SHORT for tail in ((0, 0), (0, 1))}
SIGNS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge, "=": operator.eq}


def held_by(text):
    """Releases of the grid that meet plain conditions."""
    held = set(RELEASES)
    for condition in text.split(","):
        sign, release = re.fullmatch(r" *([<>=]+) *([0-9.]+) *", condition).groups()
        numbers = tuple(int(n) for n in release.split("."))
        bound = numbers + (0,) * (5 - len(numbers))
        held = {r for r in held if SIGNS[sign](r, bound)}
    return held


REQUIREMENTS = {
    "= 1.2.3": None, ">= 2, < 3": None, "<1.0.0": None, ">=1.2 ,<= 1.2.0": None, "> 2.1,< 2.1": None, "=0": None, "< 0": None,
    ">1.2,<=2": None, "= 1.*": ">=1,<2", "= 1.*.*": ">=1,<2", "=1.2.*": ">=1.2,<1.3", "~> 1.2.1": ">=1.2.1,<1.3", "^ 1.2.1": ">=1.2.1,<2",
    "^1.0.0,<1.3": ">=1,<1.3",
}
RANGES = ["< 2.0.0", ">= 1.2, < 1.3", "<= 1.2.3", "= 1.2.3.0", "> 1.2.3", "< 0", ">= 0", "< 3,>= 1.0.1"]


def test_verdicts_agree_with_every_release(spark):
    pairs = [(version, affected) for version in REQUIREMENTS for affected in RANGES]
    rows = spark.createDataFrame(pairs, "version string, affected string")
    verdict = version_verdict(releases_within(F.col("version"), shorthand=True), releases_within(F.col("affected")))
    for version, affected, got in rows.select("version", "affected", verdict).collect():
        allowed, held = held_by(REQUIREMENTS[version] or version), held_by(affected)
        want = "unclear" if not allowed else "affected" if allowed <= held else "possible" if allowed & held else "safe"
        assert got == want, (version, affected)


@pytest.mark.parametrize("text", [None, "", "1.2.3", "= v1", "= release/v1", ">= 1,", "= 1..2", "= 1234567890", "^ 0.1.2", "~> 1.2", "= 1.2\n", "= *", "> 1.*"])
def test_other_forms_are_unknown(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(releases_within(F.col("t"), shorthand=True).isNull()).first()
    assert row[0]


def test_ranges_take_no_shorthand(spark):
    row = spark.createDataFrame([("= 1.*",)], "t string").select(releases_within(F.col("t")).isNull()).first()
    assert row[0]


def test_leading_verdict_puts_unclear_before_safe(spark):
    rows = spark.createDataFrame([(1, "safe"), (1, "unclear"), (2, "safe"), (2, "possible"), (3, "safe")], "k int, v string")
    assert {tuple(r) for r in rows.groupBy("k").agg(leading_verdict(F.col("v"))).collect()} == {(1, "unclear"), (2, "possible"), (3, "safe")}
