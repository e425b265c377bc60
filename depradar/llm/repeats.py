"""Periodic runs: stretches of a text in which the same words come again and again.

A run is a maximal stretch with smallest period ``q`` (words ``q`` apart are
identical) that repeats often enough. In one of two opposite word orders, its
period is the length of a Lyndon word that starts in it. Phase one of Baier's
suffix sorter groups suffixes by exactly these longest Lyndon prefixes, so
every run shows as a chain of equal neighbouring groups under one of the orders.
Each chain is extended by longest common extensions to the whole run.

A word that lies in no repeated gram of a few words can't be in a run, so only
stretches of repeated grams are sorted. That loses nothing and leaves out most
of ordinary prose.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from depradar.llm.text import NON_SPACE, Words, grams, mix, whole, utf8, with_text_columns, words

MIN_WORDS = 6
MIN_REPEATS = 4
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_chains(ranks: list[int], size: int, least: int) -> list[tuple[int, int]]:
    """Where a Lyndon word is repeated ``least`` times or more in a row, as (start, length of the word).

    ``ranks`` holds values from 0 to ``size - 1``, and -1 as a barrier between
    stretches, first and last. The blocks that are still open always cover the
    text without gaps. The group of the greatest blocks is final: each chain of
    its blocks lengthens the block before it, whose group is split by the number
    of blocks taken in. Each block is taken in once, so time is linear.
    """
    group = ranks[:]
    left = list(range(-1, len(ranks) - 1))
    members: list[list[int]] = [[] for _ in range(size)]
    for i, r in enumerate(ranks):
        if r >= 0:
            members[r].append(i)
    lengths = [1] * size
    below = list(range(-1, size - 1))
    above = [*range(1, size), -1]
    found = []
    g = size - 1
    while g >= 0:
        step = lengths[g]
        longer: dict[tuple[int, int], list[int]] = {}
        for i in members[g]:
            if group[i] != g:
                continue
            before = left[i]
            low = group[before]
            if low == g:
                continue
            end, count = i + step, 1
            while group[end] == g:
                end += step
                count += 1
            if count >= least:
                found.append((i, step))
            left[end] = before
            if low >= 0:
                longer.setdefault((low, count), []).append(before)
        for low, count in sorted(longer, reverse=True) if len(longer) > 1 else longer:
            # The greatest count is placed first, so it ends up above the others.
            new, over = len(lengths), above[low]
            lengths.append(lengths[low] + count * step)
            below.append(low)
            above.append(over)
            below[over] = above[low] = new
            members.append(longer[low, count])
            for i in longer[low, count]:
                group[i] = new
        members[g] = []
        g = below[g]
    return found


def common_extension(values: np.ndarray, a: int, b: int, step: int) -> int:
    """How many values from ``a`` and from ``b`` on are equal, going forward (``step`` 1) or backward (-1)."""
    same, width = 0, 8
    while True:
        x, y = (values[i + same : i + same + width] if step > 0 else values[max(0, i - same - width + 1) : max(0, i - same + 1)][::-1] for i in (a, b))
        n = min(len(x), len(y))
        differ = np.flatnonzero(x[:n] != y[:n])
        if len(differ):
            return same + int(differ[0])
        same += n
        if n < width:
            return same
        width *= 2


def runs_of(values: np.ndarray, min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """Runs in ``values`` as (start, length, period), by start and then period.

    A run is at least ``min_length`` long and ``min_repeats`` (2 or more) times its period.
    Negative values stand for barriers, which no run contains; each is used once.
    """
    distinct, ranks = np.unique(values, return_inverse=True)
    barriers = int(np.searchsorted(distinct, 0))
    ranks, size = ranks - barriers, len(distinct) - barriers
    found = set()
    for order in (ranks, size - 1 - ranks):
        chained = np.concatenate([[-1], np.where(ranks < 0, -1, order), [-1]]).tolist()
        for start, period in lyndon_chains(chained, size, min_repeats - 1):
            start -= 1
            begin = start - common_extension(values, start - 1, start + period - 1, -1) if start else 0
            end = start + period + common_extension(values, start, start + period, 1)
            if end - begin >= max(min_length, min_repeats * period):
                found.add((begin, end - begin, period))
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repeated_stretches(split: Words, gram: int) -> np.ndarray:
    """For every word, whether it lies in a run of ``gram`` words that its text holds more than once."""
    n = len(split.hashes)
    inside = np.flatnonzero(whole(split.first, gram))
    text = np.repeat(np.arange(len(split.first) - 1, dtype=np.uint64), np.diff(split.first))
    keys = grams(split.hashes, gram)[inside] + mix(text[inside] + np.uint64(1))
    order = np.argsort(keys)
    equal = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][equal]] = again[order[:-1][equal]] = True
    turns = np.zeros(n + 1, np.int64)
    turns[inside[again]] += 1
    turns[inside[again] + gram] -= 1
    return np.cumsum(turns[:n]) > 0


def _slice_runs(split: Words, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Runs of all texts of a slice, with starts counted from the slice's first word."""
    gram = min(max(min_length, min_repeats * q) - q for q in range(1, min_length + 1))
    kept = np.flatnonzero(_repeated_stretches(split, gram))
    if not len(kept):
        return []
    text = np.searchsorted(split.first, kept, "right")
    breaks = np.flatnonzero((np.diff(kept) > 1) | (np.diff(text) > 0)) + 1
    _, ids = np.unique(split.hashes[kept], return_inverse=True)
    values = np.insert(ids, breaks, -1 - np.arange(len(breaks)))
    at = np.insert(kept, breaks, -1)
    return [(int(at[s]), length, period) for s, length, period in runs_of(values, min_length, min_repeats)]


def _collapsed(split: Words, texts: pa.Array, dropped: np.ndarray) -> pa.Array:
    """The texts without their dropped words, the others joined by single spaces; NULL stays NULL."""
    kept = np.flatnonzero(~dropped)
    data = split.data.copy()
    turns = np.zeros(len(data) + 1, np.int32)
    turns[split.starts[kept]] += 1
    turns[split.ends[kept]] -= 1
    taken = np.cumsum(turns[:-1]) > 0
    text = np.searchsorted(split.first, kept, "right")
    gaps = split.ends[kept[:-1]][text[1:] == text[:-1]]
    data[gaps] = 32
    taken[gaps] = True
    # A text's bytes end where the next one's begin; its kept bytes are counted up to there.
    _, offsets = utf8(texts)
    ends = np.concatenate([[0], np.cumsum(taken)])[offsets].astype(np.int32)
    valid = pa.array(np.asarray(texts.is_valid())).buffers()[1] if texts.null_count else None
    return pa.Array.from_buffers(pa.string(), len(texts), [valid, pa.py_buffer(ends.tobytes()), pa.py_buffer(data[taken].tobytes())])


def with_runs(df: DataFrame, column: str = "text", min_length: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``df`` with the periodic runs of every text and the text without its repetitions.

    Adds ``runs`` (start and length in words, and period; by start, then period)
    and ``collapsed``: all words but those that some run holds after its first
    period, joined by single spaces. Words are separated by ASCII white space and
    compared with case. NULL texts have no runs and a NULL ``collapsed``, empty ones
    an empty one. Columns of ``df`` with these names are replaced, all others kept.
    """

    def compute(texts: pa.Array) -> list[pa.Array]:
        split = words(texts, NON_SPACE, ignore_case=False)
        found = _slice_runs(split, min_length, min_repeats)
        starts, lengths, periods = (np.array(c, np.int64) for c in (zip(*found) if found else ([], [], [])))
        text = np.searchsorted(split.first, starts, "right") - 1
        turns = np.zeros(len(split.hashes) + 1, np.int64)
        np.add.at(turns, starts + periods, 1)
        np.add.at(turns, starts + lengths, -1)
        items = pa.StructArray.from_arrays([pa.array(starts - split.first[text]), pa.array(lengths), pa.array(periods)], fields=list(_RUNS.value_type))
        offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), items, type=_RUNS), _collapsed(split, texts, np.cumsum(turns[:-1]) > 0)]

    return with_text_columns(df, column, "runs array<struct<start:long,length:long,period:long>>, collapsed string", compute)
