"""Neighbouring rows of an ordered table, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depradar.sources.storage import staged


def with_following(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Add ``following``: the next row by ``order`` with the same ``keys``, as a struct; NULL for the last one.

    ``keys`` and ``order`` together are unique and not NULL. The whole table is
    sorted over many tasks, so that one large group does not end up in one of them.
    The last row of a sorted part finds its neighbour in the first row of the next part.
    """
    place = [*keys, *order]
    parts = staged(rows.repartitionByRange(*place).withColumn("_part", F.spark_partition_id()), "ordered_rows")
    row = F.struct(*rows.columns)
    firsts = parts.groupBy("_part").agg(F.min_by(row, F.struct(*place)).alias("_first"))
    # One row per sorted part.
    next_parts = firsts.select("_part", F.lead("_first").over(Window.orderBy("_part")).alias("_next_part"))
    inside = F.lead(row).over(Window.partitionBy("_part").orderBy(*place))
    found = parts.withColumn("following", inside).join(next_parts, "_part")
    found = found.withColumn("following", F.coalesce("following", "_next_part"))
    same = F.struct(*[F.col(f"following.{key}") for key in keys]) == F.struct(*keys)
    return found.select(*rows.columns, F.when(same, F.col("following")).alias("following"))
