"""cohortlens: cohort analysis of coded charge records on Apache Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` transform built from
built-in Spark SQL functions, so Catalyst can prune columns, push filters
into the Parquet scan and keep whole-stage code generation intact.
"""

__version__ = "0.1.0"
