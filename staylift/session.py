"""Spark session builder for the CLI. The library itself works with any SparkSession."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_OPTIONS = {
    "spark.app.name": "staylift",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The feature table alone needs more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of each DataFrame call costs more than the call itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `DEFAULT_OPTIONS`, overridden by `options`."""
    conf = SparkConf().setAll(list({**DEFAULT_OPTIONS, **(options or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
