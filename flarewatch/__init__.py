"""Flare-risk scoring and analytics on Spark.

The package validates and scores observation records, names the threshold
triggers behind each score, keeps an append-only prediction log, and answers
analytics, evaluation and training-history questions over those tables.
Everything runs as DataFrame / Spark SQL / ``pyspark.ml`` / Structured
Streaming work, so the same code serves a laptop fixture and a large cluster.

Layout:

* ``functions`` -- column expressions (JSON parsing, rules, scoring scalars).
* ``sources``   -- table readers and writers (Parquet, CSV, versioned tables,
  model artefacts).
* ``operators`` -- DataFrame-in / DataFrame-out building blocks.
* ``plans``     -- named jobs that read the tables of a data folder and
  compose operators into one answer.
* ``streaming`` -- the same jobs over streams, with checkpoints.
"""

from flarewatch.functions.time import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
