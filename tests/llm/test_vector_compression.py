"""Codes from cover trees against plain Lloyd's method over all distances."""

import numpy as np
import pytest

from depradar.llm import vector_compression as vc


def plain_codes(vectors, first, parts, passes):
    """Codes, errors and codebooks by comparing every part with every entry."""
    cut = vectors.reshape(len(vectors), parts, -1)
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()

    def assign():
        squares = ((cut[:, :, None, :] - books[None]) ** 2).sum(-1)
        return squares.argmin(-1), squares.min(-1).sum(1)

    for _ in range(passes):
        codes, _ = assign()
        for part in range(parts):
            for entry in range(len(first)):
                own = cut[codes[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    return (*assign(), books)


@pytest.mark.parametrize("n, spread", [(1, 50), (17, 3), (900, 2), (5000, 60)])
def test_trees_cover_their_points_and_find_the_nearest_entries(n, spread):
    rng = np.random.default_rng(n)
    points = rng.integers(-spread, spread, (n, 3))
    tree = vc.cover_tree(points)
    assert (points[tree.order] == tree.points).all() and sorted(tree.order) == list(range(n))
    for center, radius, begin, end, child, children in zip(*tree[2:]):
        assert vc._distance(tree.points[begin:end], center).max() <= radius
        assert not children or (tree.begin[child] == begin and tree.end[child + children - 1] == end)
    entries = points[rng.integers(0, n, 9)] + rng.integers(0, 2, (9, 3))
    begin, end, entry = vc.nearest_entries(tree, entries)
    found = np.full(n, -1)
    found[vc._ranges(begin, end)] = np.repeat(entry, end - begin)
    want = vc.squared_distances(tree.points, entries).argmin(axis=1)
    assert (found == want).all()
    totals = vc.entry_totals(tree, entries)
    assert all((totals[e] == [(want == e).sum(), *tree.points[want == e].sum(0)]).all() for e in range(9))


def test_whole_subtrees_are_settled_at_once():
    rng = np.random.default_rng(0)
    entries = np.array([[0, 0], [10_000, 0], [0, 10_000]])
    tree = vc.cover_tree(np.concatenate([e + rng.integers(-50, 50, (1000, 2)) for e in entries]))
    begin, _, _ = vc.nearest_entries(tree, entries)
    assert len(begin) < 20


def _rows():
    """Made-up vectors: copies, ties, repeated rows, NULL keys and labels, and vectors to be left out."""
    rng = np.random.default_rng(4)
    rows = [(int(i) * 2, rng.normal(0, 0.2, 8).astype(np.float32).tolist(), int(i) % 3 if i % 7 else None, "x") for i in rng.permutation(300)]
    rows += rows[:40] + [(i, rows[0][1], 1, None) for i in range(1, 400, 2)] + [(None, rows[5][1], None, "y")]
    odd = [None, [], [None] * 8, [0.5] * 7 + [None], [float("nan")] * 8, [float("inf")] + [0.0] * 7, [float("-inf")] + [0.0] * 7]
    return rows, [(-1 - i, v, 0, "odd") for i, v in enumerate(odd)]


def test_codes_equal_plain_lloyd(spark):
    rows, odd = _rows()
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, Code string").repartition(4)
    found, books = vc.compress(spark, frame, parts=4, entries=20, passes=2)
    assert found.columns == ["vec_id", "label", "code", "error"]
    vectors = np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)
    firsts = {r[0]: v for r, v in zip(rows, vectors) if r[0] is not None}
    codes, errors, want = plain_codes(vectors, np.array([firsts[k] for k in sorted(firsts)[:20]]), 4, 2)
    assert (books == want).all()
    expected = [(r[0], r[2], bytes(c.tolist()).hex(), int(e)) for r, c, e in zip(rows, codes, errors)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    found, books = vc.compress(spark, spark.createDataFrame([(1, [0.5, -0.001])], schema), parts=2)
    assert [tuple(r) for r in found.collect()] == [(1, "0000", 0)] and books.tolist() == [[[128]], [[-1]]]
    found, _ = vc.compress(spark, spark.createDataFrame([(1, None)], schema), parts=2)
    assert found.collect() == []
