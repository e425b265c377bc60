"""The next row of a group, however the table is split."""

from depradar.operators.sequence import with_following


def test_following_row_crosses_parts(spark):
    # One group holds most rows, so it is spread over several sorted parts.
    rows = [("hot", i * 7 % 5000) for i in range(5000)] + [("small", 1), ("small", 0), ("single", 3)]
    table = spark.createDataFrame(rows, "k string, n int").repartition(6)
    merge = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merge, "false")
    try:
        found = with_following(table, ["k"], ["n"]).collect()
    finally:
        spark.conf.set(merge, "true")
    got = {(r["k"], r["n"]): r["following"] and tuple(r["following"]) for r in found}
    want = {}
    for k in ("hot", "small", "single"):
        order = sorted(n for key, n in rows if key == k)
        want |= {(k, n): (k, later) for n, later in zip(order, order[1:])} | {(k, order[-1]): None}
    assert len(found) == len(rows) and got == want


def test_following_row_of_an_empty_table(spark):
    assert with_following(spark.createDataFrame([], "k string, n int"), ["k"], ["n"]).count() == 0
