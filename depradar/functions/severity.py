"""Advisory severity: clean labels and their rank."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clean severity labels in rank order 1 to 4.
SEVERITY_LABELS = ["low", "moderate", "high", "critical"]


def severity_label(raw: Column) -> Column:
    """Lower-case; 'medium' becomes 'moderate'; the four labels pass; anything else is 'low'."""
    lowered = F.lower(raw)
    return (
        F.when(lowered == F.lit("medium"), F.lit("moderate"))
        .when(lowered.isin(*SEVERITY_LABELS), lowered)
        .otherwise(F.lit("low"))
    )


def severity_rank(label: Column) -> Column:
    """1 for low up to 4 for critical; NULL for anything that is not a clean label."""
    rank = F.array_position(F.array(*[F.lit(s) for s in SEVERITY_LABELS]), label).cast("int")
    return F.when(rank > 0, rank)


def label_for_rank(rank: Column) -> Column:
    """Inverse of :func:`severity_rank`."""
    return F.element_at(F.array(*[F.lit(s) for s in SEVERITY_LABELS]), rank)
