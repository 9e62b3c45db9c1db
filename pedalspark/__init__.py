"""pedalspark: bike-share availability and weather forecasts on Spark.

Typed staging, marts, quality checks, dashboard and analysis queries, idempotent
loaders of landed feed responses and Structured Streaming pipelines, all as
DataFrame plans. Start from :mod:`pedalspark.jobs` (one function per query) or
compose the plan functions in :mod:`pedalspark.plans`.
"""

__version__ = "0.1.0"
