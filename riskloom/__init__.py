"""riskloom: a Spark-native commodity supply-risk monitor.

The package cleans raw price, news, freight, customs, trade and production
feeds, conforms them to shared commodity names, and turns them into
period-over-period scores with Green / Yellow / Red / Red Node statuses.

Layout:

* ``sources``   -- declared feed schemas, readers and snapshot writers.
* ``functions`` -- column expressions (date parsing, display names, bands).
* ``operators`` -- reusable DataFrame operators (weekly bars, trailing
  baselines, gap filling, code mapping, unpivoting, windowed counts).
* ``plans``     -- the curated datasets and the eight score jobs.
* ``streaming`` -- day-by-day score histories built from the same plans.
"""

from riskloom.session import configure_session

__all__ = ["configure_session"]
