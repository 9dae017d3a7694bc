"""linkrank: point-in-time link analysis and corpus counting on Spark.

The library turns a wiki's revision history into the link graph as it stood
on any date, ranks every title by iterative link analysis, groups pages by
first mention, and counts words in page text.  Every operation is a
DataFrame-to-DataFrame function built from Spark SQL expressions, so Catalyst
plans it and whole-stage code generation runs it.

Layout:

* ``linkrank.functions`` - column expressions (time parsing, tokenising,
  bucketing) shared by the operators.
* ``linkrank.sources`` - readers and writers: typed tables, dump records,
  adjacency and rank-state text, sharded text output, keyed-table merges.
* ``linkrank.operators`` - the relational work: revisions, snapshots,
  ranking, link groups, word counts and sketches.
* ``linkrank.plans`` - complete jobs that read a data folder and return (and
  where asked, write) a result.
* ``linkrank.streaming`` - the same state kept current over a stream.
"""

__version__ = "0.1.0"
