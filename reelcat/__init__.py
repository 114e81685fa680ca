"""reelcat: a Spark-native catalog ETL for trending-movie feeds.

It turns landed API responses (trending pages and cast-and-crew credits) into an
append-only movie store, JSON snapshots, a partitioned warehouse table, an
actor-movie pair list and a property graph, plus the analytics a data team runs
over them. Every transform is a ``DataFrame -> DataFrame`` function built from
Spark's own functions, so Catalyst plans, prunes and pushes down as usual.

Layout:

* ``reelcat.functions``: column expressions (dates, nested lists, text keys).
* ``reelcat.sources``: readers and writers (landing folders, store, JSON, CSV,
  catalog tables).
* ``reelcat.operators``: the transforms (listings, ingest, credits, graph, ...).
* ``reelcat.plans``: whole jobs that read a folder of tables and return a result.
* ``reelcat.streaming``: Structured Streaming forms of the ingest and counts.
"""

__version__ = "0.1.0"
