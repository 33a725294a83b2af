"""Date parsing for feeds whose dates arrive as text in mixed layouts.

Two policies are kept apart on purpose:

* ``strict_*``  -- a non-NULL value that does not parse is an input error
  and fails the job (``raise_error``), so a bad feed never produces a
  silently partial snapshot.
* ``first_of``  -- tries layouts in order and yields NULL when none fits.

Each layout pairs a Spark datetime pattern with an exact shape (regular
expression).  The shape pins what the pattern alone would accept loosely:
one- or two-digit day and month, exactly four year digits, no surrounding
blanks.  The pattern, evaluated by the strict resolver, rejects impossible
calendar dates such as 31/02/2024.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# layout name -> (Spark datetime pattern, exact text shape)
LAYOUTS: dict[str, tuple[str, str]] = {
    "d/M/yyyy": ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    "M/d/yyyy": ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    "yyyy-M-d": ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    "yyyy-M": ("yyyy-M", r"^[0-9]{4}-[0-9]{1,2}$"),
    "d/M/yyyy H:m:s": (
        "d/M/yyyy H:m:s",
        r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$",
    ),
    "d/M/yyyy HH:mm:ss": (
        "d/M/yyyy HH:mm:ss",
        r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$",
    ),
    "yyyy-M-d H:m:s": (
        "yyyy-M-d H:m:s",
        r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$",
    ),
    "yyyyMMdd": ("yyyyMMdd", r"^[0-9]{8}$"),
    "yyyyMM": ("yyyyMM", r"^[0-9]{6}$"),
}

# ISO-8601 date-time text: date, 'T' or blank, time, optional fraction and zone.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_layout(c: Column | str, layout: str) -> Column:
    """Timestamp of ``c`` read with ``layout``, NULL when it does not fit."""
    pattern, shape = LAYOUTS[layout]
    c = _col(c)
    return F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(pattern)))


def first_of(c: Column | str, *layouts: str) -> Column:
    """Timestamp from the first layout that fits, else NULL."""
    return F.coalesce(*[try_layout(c, layout) for layout in layouts])


def try_iso(c: Column | str) -> Column:
    """Timestamp of ISO-8601 text (no zone means UTC), else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_SHAPE), F.try_to_timestamp(c))


def strict_parse(c: Column | str, *layouts: str, label: str = "date") -> Column:
    """Like :func:`first_of`, but a non-NULL value that fits no layout fails.

    NULL input stays NULL.  The error names the offending value, so the
    failing row can be found with the pre-flight violation report.
    """
    c = _col(c)
    parsed = first_of(c, *layouts)
    return (
        F.when(c.isNull(), F.lit(None).cast("timestamp"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"unparseable {label}: '"), c, F.lit("'"))).cast(
                "timestamp"
            )
        )
    )
