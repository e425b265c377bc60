"""A plain-Python breadth-first crawl, written independently of the Spark code, for tests."""

from __future__ import annotations

import json
import uuid
from collections import Counter, deque

ECOSYSTEM_RULES = [
    (("requirements.txt", "pyproject", "setup.py", "pipfile"), "pypi"),
    (("package.json", "yarn.lock"), "npm"),
    (("pom.xml",), "maven"),
    (("gemfile",), "rubygems"),
    (("composer.json",), "packagist"),
    (("go.mod",), "golang"),
    ((".github/workflows",), "githubactions"),
]


def ecosystem(manifest):
    if not manifest:
        return "unknown"
    path = manifest.lower()
    for needles, eco in ECOSYSTEM_RULES:
        if any(n in path for n in needles):
            return eco
    return "unknown"


def node_id(purl: str) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, purl))


def parse(status, body):
    """(accepted, document or None)."""
    if status != 200 or not body:
        return False, None
    try:
        doc = json.loads(body)
    except ValueError:
        return False, None
    if not isinstance(doc, dict) or "errors" in doc:
        return False, None
    return True, doc


def declarations(doc, limit=100):
    out = []
    repo = ((doc or {}).get("data") or {}).get("repository") or {}
    manifests = ((repo.get("dependencyGraphManifests") or {}).get("nodes")) or []
    for m in manifests[:limit]:
        if not isinstance(m, dict):
            continue
        deps = ((m.get("dependencies") or {}).get("nodes")) or []
        for d in deps[:limit]:
            if not isinstance(d, dict) or d.get("packageName") is None:
                continue
            src = d.get("repository") or {}
            owner = (src.get("owner") or {}).get("login")
            out.append((m.get("filename"), d["packageName"], d.get("requirements"), owner, src.get("name")))
    return out


def latest_by_repo(responses):
    """responses: iterable of (response_id, owner, repo, fetched_at, status, body)."""
    best = {}
    for rid, owner, repo, fetched_at, status, body in responses:
        key = (owner, repo)
        if key not in best or (fetched_at, rid) > (best[key][0], best[key][1]):
            best[key] = (fetched_at, rid, status, body)
    state = {}
    for key, (fetched_at, rid, status, body) in best.items():
        ok, doc = parse(status, body)
        state[key] = (ok, fetched_at, declarations(doc) if ok else [])
    return state


def crawl(seed, max_depth, state, unlimited=False):
    """Returns (visits: {(owner, repo): depth}, edges: Counter of edge tuples)."""
    limit = None if unlimited else max(2 if max_depth is None else max_depth, 1)
    visits = {}
    edges = Counter()
    queue = deque([(seed, 1)])
    while queue:
        key, depth = queue.popleft()
        if key in visits:
            continue
        visits[key] = depth
        if key not in state or not state[key][0]:
            continue
        _, fetched_at, decls = state[key]
        parent = node_id(f"pkg:github/{key[0]}/{key[1]}")
        for manifest, name, req, owner, repo_name in decls:
            child = node_id(f"pkg:{ecosystem(manifest)}/{name}")
            edges[(parent, child, req if req else None, depth, fetched_at)] += 1
            if (limit is None or depth < limit) and owner and repo_name:
                queue.append(((owner, repo_name), depth + 1))
    return visits, edges
