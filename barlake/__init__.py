"""barlake: daily equity-bar analytics on Spark.

The package cleans raw open/high/low/close/volume feeds, loads them idempotently
into a star schema on Parquet, and computes per-bar indicators (moving
averages, returns, rolling volatility, volume spikes), sector aggregates and
the report tables behind an analytics dashboard.  Every operator is a plain
function from DataFrames to DataFrames, so Catalyst sees one lazy plan from the
Parquet scan to the result.

Layout:
    sources/    table schemas, readers and writers (Parquet, CSV, feed folders)
    functions/  column expressions: exact rounding, percent change, labels
    operators/  DataFrame -> DataFrame building blocks (joins, windows, aggs)
    plans/      jobs that read tables from a folder and return a result
    streaming/  Structured Streaming versions of the load and the alerts
"""

__version__ = "0.1.0"
