"""marketlake: prediction-market snapshot analytics on Apache Spark.

The package turns landed feed payloads into a Parquet lake and a raw history
table, builds a market dimension, two time-series facts and a dashboard mart,
keeps them current in batch or with Structured Streaming, and ships reusable
table transforms and data-quality checks.  Everything is expressed with the
DataFrame API so that Catalyst plans it and executors do the work.

Layout
------
``sources``    reading and writing: payload ingest, CSV reference files, the
               lake, raw history, upserts and table replacement.
``functions``  column expressions (URL parts, surrogate keys, safe arithmetic).
``operators``  DataFrame -> DataFrame building blocks: models, checks,
               transforms, dashboard reports and sketches.
``plans``      end-to-end jobs that wire stored tables to operators.
``streaming``  restartable Structured Streaming versions of the ingest and
               refresh jobs.
"""

__version__ = "0.1.0"
