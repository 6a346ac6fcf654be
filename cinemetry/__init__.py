"""Movie catalogue analytics on Spark.

The package turns raw title feeds into a normalised movie catalogue, generates
viewer activity, checks integrity rules, applies batch changes, answers
catalogue and engagement queries and exports snapshots. Every job is expressed
with DataFrame and Spark SQL operations so that it scales with the cluster.

Layout:

* ``sources``   -- readers for catalogue tables, raw feeds and databases
* ``functions`` -- column expressions (parsing, cleaning, literals, draws)
* ``operators`` -- reusable table operators (dense ids, integrity rules,
  changes, graph walks, generators)
* ``plans``     -- the catalogue's queries and jobs, one function per query
* ``streaming`` -- Structured Streaming ingest and incremental aggregates
"""

__version__ = "0.1.0"
