"""Rolling comparison windows relative to an ``as_of`` day.

Scores compare a recent window with the one before it: the recent window is
every day on or after ``as_of - recent_days`` (with no upper bound, so rows
dated after ``as_of`` count as recent), the prior window the ``recent_days``
before that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def recent_and_prior(day: Column, as_of: dt.date, recent_days: int, prior_days: int) -> tuple[Column, Column]:
    """Conditions (in recent window, in prior window) for ``day``."""
    recent_start = F.date_sub(F.lit(as_of), recent_days)
    prior_start = F.date_sub(F.lit(as_of), prior_days)
    return day >= recent_start, (day >= prior_start) & (day < recent_start)
