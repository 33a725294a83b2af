"""Join operators for a large fact side against a small dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.tables import broadcast_if_small


def _key(c: Column, cast: str | None) -> Column:
    return c.cast(cast) if cast else c


def full_join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    fact_key: str,
    dim_key: str,
    cast: str | None = None,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Full outer join of ``facts`` with a small ``dimension`` on one key,
    without shuffling the facts.

    Computed as ``facts LEFT JOIN dimension`` with the dimension broadcast
    when its estimated size is small (matched pairs and
    unmatched facts) plus the dimension rows matching no fact.  Those are
    found against the distinct fact keys, which are few, so the fact side is
    scanned twice but never shuffled whole.  The result equals the full
    outer join: NULL keys never match and repeated rows repeat their
    matches.  Column names of the two sides must not collide.

    ``fact_keys`` may supply the facts' key values from a cheaper source (a
    one-column frame holding exactly the keys the facts carry), so the key
    pass does not recompute joins or windows that produced ``facts``.
    """
    cond = _key(facts[fact_key], cast) == _key(dimension[dim_key], cast)
    left = facts.join(broadcast_if_small(dimension), cond, "left")
    source = facts if fact_keys is None else fact_keys
    keys = (
        source.select(F.col(source.columns[0] if fact_keys is not None else fact_key).alias("__fact_key"))
        .where(F.col("__fact_key").isNotNull())
        .distinct()
    )
    unmatched = dimension.join(
        keys, _key(dimension[dim_key], cast) == _key(keys["__fact_key"], cast), "left_anti"
    )
    return left.unionByName(unmatched, allowMissingColumns=True)
