"""Version requirements and vulnerable ranges as intervals of releases.

A release is dot-joined numbers, compared number by number; absent ones count
as 0. A cut is a place just before (``after`` = 0) or just after (1) a release.
Every text of comma-separated conditions keeps the releases between two cuts,
so comparing a requirement with a range is comparing their cuts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = "[0-9]{1,9}"
_RELEASE = rf"{_NUMBER}(?:\.{_NUMBER})*"
_COMPARISON = rf"\A *(<=|>=|<|>|=) *({_RELEASE}) *\z"
# '= 4.*', '= 4.*.*', '= 4.1.*', '~> 4.1.2', and '^ 4.1.2' with a first number above 0.
_SHORTHAND = (
    rf"\A *(?:= *{_NUMBER}(?:\.\*){{1,2}}|= *{_NUMBER}\.{_NUMBER}\.\*"
    rf"|~> *{_NUMBER}\.{_NUMBER}\.{_NUMBER}|\^ *(?=[0-9]*[1-9]){_NUMBER}\.{_NUMBER}\.{_NUMBER}) *\z"
)

VERDICTS = ["affected", "possible", "unclear", "safe"]
"""Verdicts on a declared version, the most telling first."""


def _cut(release: Column, after: int) -> Column:
    return F.struct(release.alias("release"), F.lit(after).alias("after"))


def _between(lower: Column, upper: Column) -> Column:
    return F.struct(lower.alias("lower"), upper.alias("upper"))


def _release(text: Column) -> Column:
    """Numbers of a release without its trailing zeros, which makes equal releases equal arrays."""
    return F.split(F.regexp_replace(text, r"(\.0+)+$", ""), r"\.").try_cast("array<int>")


def _everything() -> Column:
    # No release has a number of ten digits.
    return _between(_cut(F.array(F.lit(0)), 0), _cut(F.array(F.lit(2**31 - 1)), 0))


def _comparison(condition: Column) -> Column:
    sign = F.regexp_extract(condition, _COMPARISON, 1)
    release = _release(F.regexp_extract(condition, _COMPARISON, 2))
    before, after = _cut(release, 0), _cut(release, 1)
    return _between(
        F.when(sign.isin("=", ">="), before).when(sign == ">", after).otherwise(_everything()["lower"]),
        F.when(sign.isin("=", "<="), after).when(sign == "<", before).otherwise(_everything()["upper"]),
    )


def _shorthand(condition: Column) -> Column:
    """From the given release up to the next one of the last number that is held fixed."""
    numbers = F.regexp_extract_all(condition, F.lit("[0-9]+"), F.lit(0)).try_cast("array<int>")
    fixed = F.when(condition.contains("^"), 1).when(condition.contains("~>"), 2).otherwise(F.size(numbers))
    following = F.concat(F.slice(numbers, 1, fixed - 1), F.array(F.get(numbers, fixed - 1) + 1))
    return _between(_cut(_release(F.regexp_extract(condition, _RELEASE, 0)), 0), _cut(following, 0))


def releases_within(text: Column, shorthand: bool = False) -> Column:
    """The interval of releases that meet every condition of ``text``; NULL if it is NULL or of another form.

    Conditions are ``<``, ``<=``, ``>``, ``>=`` or ``=`` and a release; with
    ``shorthand`` also wildcards, ``~>`` and ``^``. An interval whose lower cut is not
    below its upper one is empty.
    """

    def interval(condition: Column) -> Column:
        known = F.when(condition.rlike(_COMPARISON), _comparison(condition))
        return known.when(condition.rlike(_SHORTHAND), _shorthand(condition)) if shorthand else known

    def both(left: Column, right: Column) -> Column:
        overlap = _between(F.greatest(left["lower"], right["lower"]), F.least(left["upper"], right["upper"]))
        return F.when(left.isNotNull() & right.isNotNull(), overlap)

    return F.aggregate(F.transform(F.split(text, ","), interval), _everything(), both)


def release_cut(text: Column) -> Column:
    """The cut just after a release; NULL for any other text, spaces included."""
    return F.when(text.rlike(rf"\A{_RELEASE}\z"), _cut(_release(text), 1))


def holds_release(interval: Column, cut: Column) -> Column:
    """Whether an interval holds the release just before ``cut``."""
    return (interval["lower"] < cut) & (interval["upper"] >= cut)


def version_verdict(allowed: Column, vulnerable: Column) -> Column:
    """Whether the releases a requirement allows lie in a vulnerable range: one of :data:`VERDICTS`.

    ``affected`` if all do, ``possible`` if some do, ``safe`` if none does, and
    ``unclear`` if either interval is unknown or the requirement allows no release.
    """
    unknown = allowed.isNull() | vulnerable.isNull() | (allowed["lower"] >= allowed["upper"])
    inside = (allowed["lower"] >= vulnerable["lower"]) & (allowed["upper"] <= vulnerable["upper"])
    meets = F.greatest(allowed["lower"], vulnerable["lower"]) < F.least(allowed["upper"], vulnerable["upper"])
    return F.when(unknown, "unclear").when(inside, "affected").when(meets, "possible").otherwise("safe")


def leading_verdict(verdict: Column) -> Column:
    """Aggregate: the verdict of a group that comes first in :data:`VERDICTS`."""
    order = F.lit(VERDICTS)
    return F.element_at(order, F.min(F.array_position(order, verdict)).cast("int"))
