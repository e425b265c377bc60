"""Direct and transitive dependents against a plain walk of the reversed graph."""

from collections import defaultdict

import pytest

from depradar import jobs
from tests import plain_bfs as ref
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_dependents_are_within_a_tenth_of_the_exact_number(spark, scale):
    root = data_root(scale)
    rows = spark.read.parquet(f"{root}/manifest_responses.parquet").select("response_id", "owner", "repo", "fetched_at", "status", "body").collect()
    leads = defaultdict(set)
    for repo, (accepted, _, declared) in ref.latest_by_repo([tuple(r) for r in rows]).items():
        for d in declared if accepted else ():
            if d[3] and d[4]:
                leads[(d[3], d[4])].add(repo)

    def everyone(start):
        seen, rest = set(), [start]
        while rest:
            for repo in leads.get(rest.pop(), ()):
                if repo not in seen:
                    seen.add(repo)
                    rest.append(repo)
        return seen - {start}

    found = {(r.owner, r.repo): r for r in jobs.transitive_dependents(spark, root).collect()}
    assert set(found) == set(leads)
    for repo, row in found.items():
        exact = len(everyone(repo))
        assert row.direct_dependents == len(leads[repo] - {repo})
        assert abs(row.estimated_dependents - exact) <= 0.1 * exact
