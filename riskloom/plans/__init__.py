"""Curated datasets and score jobs, one function per published table.

Every job takes ``(spark, root)`` where ``root`` is the folder holding the
raw feeds, plus keyword parameters (``as_of``, code maps, weights) with the
monitor's standard values as defaults.  Jobs return lazy DataFrames; writing
snapshots is left to :mod:`riskloom.plans.publish`,
:func:`riskloom.plans.overview.refresh_scores` and the callers.
"""
