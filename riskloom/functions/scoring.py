"""Score arithmetic shared by the pipelines: bands, changes and clamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity order of statuses, worst first.
SEVERITY: tuple[str, ...] = ("Red Node", "Red", "Yellow", "Green")


def band(rules: Sequence[tuple[Column, str]], otherwise: str | None) -> Column:
    """Status from the first rule whose condition holds.

    ``rules`` is an ordered list of (condition, status); ``otherwise`` is the
    status when none holds (``None`` gives NULL).
    """
    chain = None
    for cond, label in rules:
        chain = (F.when if chain is None else chain.when)(cond, F.lit(label))
    return chain.otherwise(F.lit(otherwise))


def clamp(c: Column, lo: float, hi: float) -> Column:
    """Limit ``c`` to ``[lo, hi]``; NULL stays NULL (unlike greatest/least)."""
    return F.when(c > hi, F.lit(float(hi))).when(c < lo, F.lit(float(lo))).otherwise(c)


def severity_rank(status: Column) -> Column:
    """0 for Red Node ... 3 for Green; NULL for NULL or unknown statuses."""
    chain = None
    for i, label in enumerate(SEVERITY):
        chain = (F.when if chain is None else chain.when)(status == F.lit(label), F.lit(i))
    return chain


def status_of_rank(rank: Column) -> Column:
    """Inverse of :func:`severity_rank`."""
    chain = None
    for i, label in enumerate(SEVERITY):
        chain = (F.when if chain is None else chain.when)(rank == F.lit(i), F.lit(label))
    return chain
