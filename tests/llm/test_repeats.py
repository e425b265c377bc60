"""Periodic runs against a plain search over all periods, on small made-up texts."""

import random
import re

import numpy as np
import pytest

from depradar.llm import repeats


def plain_runs(words, min_length=6, min_repeats=4):
    """Every maximal stretch of each period, without those that a smaller period explains."""
    found = set()
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            stretch = words[start : start + length]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if end > start and length >= max(min_length, min_repeats * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("limits", [(6, 4), (6, 3), (2, 2)])
def test_runs_equal_a_plain_search(limits):
    rng = random.Random(3)
    for _ in range(1500):
        values = [rng.randrange(rng.randrange(1, 5)) for _ in range(rng.randrange(45))]
        if rng.random() < 0.5 and values:
            begin, period = rng.randrange(len(values)), rng.randrange(1, 7)
            values = [v if i < begin else values[min(begin + (i - begin) % period, len(values) - 1)] for i, v in enumerate(values)]
        assert repeats.runs_of(np.array(values, np.int64), *limits) == plain_runs(values, *limits), values


def test_long_values_take_linear_time():
    n = 300_000
    assert repeats.runs_of(np.zeros(n, np.int64)) == [(0, n, 1)]
    assert repeats.runs_of(np.arange(n)) == []
    assert repeats.runs_of(np.arange(n) % 1000) == [(0, n, 1000)]


def _collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_texts_keep_their_columns_and_lose_their_repetitions(spark):
    rng = random.Random(8)
    prose = " ".join(f"w{rng.randrange(30)}" for _ in range(500))
    texts = [
        None, "", " \n\t ", "one", "no no no no no", "no no no no no no", "No no No no No no no", "\tä\x0bä ä\nä  ä ä ä end ",
        "a b a b a b a b a", "x a b a b a b a b a b c c c c c c c", "a b " * 8, prose, f"{prose} {'la la di ' * 40}{prose}", "copy me " * 3, "copy me " * 3,
        "long " * 200_000, "ab" * 70_000 + " z z z z z z",
    ]
    rows = [(i if i % 5 else None, t, "mine", [i]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string, extra array<int>").repartition(3)
    found = repeats.with_runs(docs)
    assert found.columns == ["doc_id", "text", "extra", "runs", "collapsed"]
    got = {r.extra[0]: r for r in found.collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        want = [(0, 200_000, 1)] if text and text.startswith("long") else plain_runs(words)
        assert [tuple(r) for r in got[i].runs] == want
        assert got[i].collapsed == (None if text is None else _collapsed(words, want))
        assert got[i].text == text


def test_no_texts(spark):
    assert repeats.with_runs(spark.createDataFrame([], "text string")).collect() == []
