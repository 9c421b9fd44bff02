"""castwatch: fleet analytics for casting machines on Apache Spark.

Device documents and sensor-reading documents are stored as JSON text in
Parquet tables. The library turns them into typed, deduplicated collections,
keeps each machine's latest reading current, scores readings with a Spark ML
failure model and renders map layers (heat points and markers), together with
data-quality, layout, load-statistics and streaming jobs.

Every operator is a DataFrame-in, DataFrame-out function built from Spark SQL
expressions, so Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
