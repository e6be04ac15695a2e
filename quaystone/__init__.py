"""quaystone: batch and streaming data pipelines for a music-streaming app and a
balance-training device, written with Spark's DataFrame, SQL and Structured
Streaming APIs.

Sub-packages:

* ``functions``  -- Column expressions (time conversion, surrogate keys, text rules).
* ``sources``    -- readers for the raw inputs: Parquet tables, daily event CSV
  folders, JSON-lines landing zones.
* ``sinks``      -- writers and table management: load modes, quoted CSV,
  compressed JSON zones, catalog registration, physical layout.
* ``operators``  -- reusable DataFrame operators: latest-row-per-key, distinct
  events, graph algorithms, sketches, least squares.
* ``plans``      -- the jobs themselves (history, warehouse, hourly star,
  lakehouse, usage reports, analytics), each a function of DataFrames or of
  ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming versions of the log and sensor jobs.
"""

__version__ = "0.1.0"
