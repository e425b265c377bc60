"""Each job with a SQL statement of its result is compared with DuckDB over the same tables."""

from collections import Counter

import pytest

from depradar import jobs
from depradar.oracles import ORACLE_SQL
from tests.compare import diff, duckdb_bag, duckdb_connection, spark_bag
from tests.conftest import data_root

# Copies of one advisory revision that tie on (fetched_at, page) may differ; either is right.
FROM_FEED = {
    "feed_advisories", "feed_advisory_cwes", "feed_advisory_packages", "advisory_sync", "advisory_sync_cwes",
    "advisory_sync_packages", "advisory_feed_stream", "vulnerability_refresh", "new_findings_after_refresh", "landing_to_gold",
}
TIED_ADVISORIES_SQL = """
WITH copies AS (SELECT DISTINCT * FROM advisory_feed)
SELECT DISTINCT ghsa_id FROM copies GROUP BY ghsa_id, updated_at, fetched_at, page HAVING count(*) > 1
"""


def without_advisories(bag, columns, ids):
    """The rows of ``bag`` that belong to none of the advisories ``ids``."""
    at = columns.index("advisory_id" if "advisory_id" in columns else "ghsa_id")
    return Counter({row: n for row, n in bag.items() if row[at] not in ids})


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_oracle(spark, name, scale):
    root = data_root(scale)
    con = duckdb_connection(root)
    df = getattr(jobs, name)(spark, root)
    got = spark_bag(df)
    want = duckdb_bag(con, ORACLE_SQL[name], df.columns)
    if name in FROM_FEED:
        tied = {row[0] for row in con.sql(TIED_ADVISORIES_SQL).fetchall()}
        got, want = (without_advisories(bag, df.columns, tied) for bag in (got, want))
        assert want
    assert got == want, diff(got, want)
