"""depradar: software supply-chain analytics on Spark.

The library turns landed dependency-graph responses and a security-advisory
feed into a dependency graph, an incrementally loaded advisory store and a
star schema that answers "which repositories declare a package that has an
advisory, how severe is it, and is there a patch?".

Every job is a function from DataFrames to a DataFrame; I/O sits at the
edges in :mod:`depradar.sources` and :mod:`depradar.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
